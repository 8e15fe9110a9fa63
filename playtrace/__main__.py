"""Entry point for `python -m playtrace` and `spark-submit`."""

from playtrace.cli import main

if __name__ == "__main__":
    main()
