"""Entry point for `python -m tremorline` and spark-submit."""

from tremorline.cli import main

if __name__ == "__main__":
    main()
