"""Run as ``python -m hoopline``, or pass this file to ``spark-submit``."""

from hoopline.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
