"""Entry point for ``python -m taxiway`` and ``spark-submit``."""

from taxiway.cli import main

if __name__ == "__main__":
    main()
