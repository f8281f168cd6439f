"""Entry point for ``python -m cardpulse`` and application script for ``spark-submit``."""

from cardpulse.cli import main

if __name__ == "__main__":
    main()
