"""The entry point for `python -m contactlake` and `spark-submit`."""

from contactlake.cli import main

if __name__ == "__main__":
    main()
