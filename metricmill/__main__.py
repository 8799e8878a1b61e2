"""Entry point for ``python -m metricmill`` and ``spark-submit``."""

from metricmill.cli import main

if __name__ == "__main__":
    main()
