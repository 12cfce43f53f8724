"""Entry point: run a job with `python -m sluicebox`, or pass this file to spark-submit."""

from sluicebox.cli import main

if __name__ == "__main__":
    main()
