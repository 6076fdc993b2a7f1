"""Entry point for `python -m playlist_engine` and `spark-submit playlist_engine/__main__.py`."""

from playlist_engine.cli import main

if __name__ == "__main__":
    main()
