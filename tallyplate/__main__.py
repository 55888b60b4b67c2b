"""Entry point for `python -m tallyplate` and for `spark-submit`."""

from tallyplate.cli import main

if __name__ == "__main__":
    main()
