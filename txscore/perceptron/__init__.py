"""Perceptron training and scoring on amounts and one-hot encoded categories."""

from pyspark import cloudpickle

from txscore.perceptron import kernel

# Pickle the kernel module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(kernel)
