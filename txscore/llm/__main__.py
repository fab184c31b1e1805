"""The command line: ``python -m txscore.llm JOB --data-dir DIR [--output-dir DIR] [settings]``."""

import sys

from txscore.cli import main
from txscore.llm import jobs

_JOBS = (
    jobs.quality_rules,
    jobs.quality_classifier,
    jobs.simhash_near_dedup,
    jobs.pii_spans,
    jobs.license_scan,
    jobs.source_mixing,
    jobs.token_counts,
    jobs.token_id_output,
    jobs.best_fit_packing,
    jobs.nearest_neighbours,
)

if __name__ == "__main__":
    sys.exit(main(jobs={job.__name__: job for job in _JOBS}))
