"""Entry point for `python -m plantilla` and spark-submit."""

from plantilla.cli import main

if __name__ == "__main__":
    main()
