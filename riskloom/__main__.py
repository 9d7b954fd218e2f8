"""Run a job: ``python -m riskloom --help``, or submit this file with ``spark-submit``."""

from riskloom.cli import main

if __name__ == "__main__":
    main()
