"""Run a text processing job on a data directory."""

from playlist_engine.cli import main
from playlist_engine.llm.jobs import TEXT_JOBS

if __name__ == "__main__":
    main(commands=TEXT_JOBS)
