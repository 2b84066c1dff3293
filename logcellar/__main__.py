"""Entry point for `python -m logcellar` and `spark-submit`."""

from logcellar.cli import main

if __name__ == "__main__":
    main()
