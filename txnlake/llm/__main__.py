"""Run a training-data job on a data directory and write the result to a new Parquet directory."""

import argparse

from txnlake.llm.jobs import JOBS
from txnlake.session import create_session

if __name__ == "__main__":
    by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(prog="python -m txnlake.llm", description=__doc__)
    parser.add_argument("job", choices=by_name)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    options = parser.parse_args()
    by_name[options.job](create_session(), options.data_dir).write.parquet(
        options.output
    )
