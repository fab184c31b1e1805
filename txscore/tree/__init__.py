"""Training, validation and scoring of class-balanced decision trees with a maximum leaf count."""

from pyspark import cloudpickle

from txscore.tree import blocks

# Pickle executor-side code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(blocks)
