"""Entry point for `python -m meterhouse` and for spark-submit."""

from meterhouse.cli import main

if __name__ == "__main__":
    main()
