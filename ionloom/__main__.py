"""Entry point for `python -m ionloom JOB ...`, also usable as a `spark-submit` script."""

from ionloom.cli import main

if __name__ == "__main__":
    main()
