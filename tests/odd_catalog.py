"""Generate a small random catalog with frequent nulls, ties, duplicates and malformed bodies.

All data, including the corrupted JSON, is synthetic.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone
from random import Random

from tests.support import timestamp_at, entries, reply, request, document_row

NAMES = [
    "Song",
    "song ",
    "SONG",
    "So\tng",
    "So ng",
    "Caf\u00e9",
    "Cafe\u0301",
    "😀",
    "\uffee",
    "",
]
DATES = [
    *["2020-03-15", "1999", "2005-07", "1582-10-10", "2024-02-29"],
    *["2023-02-29", "2020-13", "0000", "0000-01-01", ""],
    *["05/01/1998", "2020-3-5", "1999\n", " 1999", "20200", "2020-03-15T10"],
]
INVALID_BODIES = [
    None,
    "",
    " \r\n\t",
    "{}",
    "{ }",
    "[]",
    "null",
    "17",
    '"ok"',
    "<html>",
    '{"id":',
]
EDGE_CASE_PLAYLISTS = [
    *['{"total":0}', '{"items":null}', '{"items":[]}', '{"Items":[1]}', '{"items":""}'],
    *['{"items":{"item":{}}}', '{"items":"null"}', '{"items":[{"track":{}},7,null]}'],
]
STATUSES = [200] * 14 + [203, 299, 429, 429, 429, 429, 404, 500, 199, 300, None]
RETRY_AFTER_VALUES = [
    "0",
    "2",
    "007",
    "999999999",
    "1000000000",
    "1.5",
    "-1",
    "5\n",
    "٣",
    "soon",
    "",
    None,
]
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


class _CatalogGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice

    def maybe(self, value, instead=(None,), chance=0.1):
        return self.pick(instead) if self.random.random() < chance else value

    def some(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self.random.randint(0, max_count))]

    def key(self, prefix: str, cardinality: int):
        return self.maybe(
            f"{prefix}{self.random.randrange(cardinality)}", (None, "", "😀", "\uffee")
        )

    def instant(self) -> datetime:
        return timestamp_at(
            days=self.pick([-200, -14, -7, -1, 0, 0, 0, 0, 3, 4]),
            minutes=5 * self.random.randrange(8),
            microseconds=self.pick([0, 0, 0, 1, -1]),
        )

    def artist(self):
        return self.maybe(
            {"id": self.key("r", 25), "name": self.maybe(self.pick(NAMES))}
        )

    def track(self) -> dict:
        album = {
            "id": self.key("a", 14),
            "name": self.maybe(self.pick(NAMES[:2])),
            "album_type": self.pick(
                ["album", "ALBUM", "single", "Compilation", "", None]
            ),
            "release_date": self.maybe(self.pick(DATES)),
            "total_tracks": self.maybe(self.random.randrange(5), chance=0.5),
        }
        return {
            "id": self.key("t", 40),
            "name": self.maybe(self.pick(NAMES)),
            "duration_ms": self.pick([None, -5, 0, 1000, 3000, 5001, 7001, 215_999]),
            "popularity": self.pick([None, -1, 0, 50, 50, 50, 51, 100, 101]),
            "track_number": self.maybe(self.random.randint(1, 4)),
            "artists": self.maybe(self.some(self.artist, 3)),
            "album": self.maybe(album),
        }

    def listed_track(self):
        return self.maybe(
            {"id": self.maybe(self.key("t", 40), instead=["t0"], chance=0.3)}
        )

    def album(self) -> dict:
        items = self.some(self.listed_track, 12)
        return {
            "id": self.key("a", 14),
            "name": self.maybe(self.pick(NAMES)),
            "release_date": self.maybe(self.pick(DATES)),
            "type": self.maybe("album"),
            "popularity": self.pick([None, -1, 10, 10, 70]),
            "artists": self.maybe(
                self.some(lambda: self.maybe({"name": self.pick(NAMES)}), 2)
            ),
            "tracks": self.maybe(
                {"items": self.maybe(items, chance=0.05)}, chance=0.05
            ),
        }

    def mistyped(self, value):
        """Randomly drop fields and substitute values of other JSON types, at any nesting level."""
        if isinstance(value, dict):
            value = {
                k: self.mistyped(v)
                for k, v in value.items()
                if self.random.random() > 0.02
            }
        elif isinstance(value, list):
            value = [self.mistyped(element) for element in value]
        return self.maybe(
            value, (12, "12", 1.5, True, [1], {"v": 3}, {}, ""), chance=0.03
        )

    def text(self, document) -> str | None:
        json_options = self.pick(
            [{}, {"indent": 1}, {"ensure_ascii": False}, {"sort_keys": True}]
        )
        text = json.dumps(self.mistyped(document), **json_options)
        mutations = [
            text[:-1],
            f"{text} x",
            text * 2,
            f"{text}}}",
            f"[{text}]",
            f"\n {text}\r\n",
        ]
        return self.maybe(
            text, [*mutations, text.replace('"', "'"), *INVALID_BODIES], chance=0.2
        )

    def reply(self) -> dict:
        endpoint = self.pick(["playlists", "albums", "tracks", "tracks"])
        if endpoint == "playlists":
            items = self.some(lambda: self.maybe({"item": self.maybe(self.track())}), 6)
            resource_id = self.key("p", 14)
            body = self.maybe(
                self.text({"items": items}), EDGE_CASE_PLAYLISTS, chance=0.3
            )
        else:
            document = self.album() if endpoint == "albums" else self.track()
            resource_id = self.maybe(document["id"], [self.key(endpoint[0], 14)])
            body = self.text(document)
        status = self.pick(STATUSES)
        retry_after = self.pick(RETRY_AFTER_VALUES)
        return reply(
            endpoint, resource_id, body, status, self.instant(), retry_after=retry_after
        )

    def entry(self) -> dict:
        return entries(
            self.key("p", 25) or "",
            [self.maybe(self.track(), (None, {}))],
            entry_pos=self.random.randrange(6),
            added_at=self.maybe(
                self.instant(), (None, EPOCH, EPOCH.replace(year=1969))
            ),
            added_by=self.key("u", 30),
        )[0]

    def redelivered(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 5)
        return self.random.sample(rows, len(rows))


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _CatalogGenerator(seed)
    entry_rows = [generator.entry() for _ in range(400)]
    p1_items = [row["item"] for row in entry_rows if row["playlist_id"] == "p1"]
    entry_rows += (
        entries("copy", p1_items)
        + entries("copy 2", p1_items)
        + entries("edit", p1_items[3:])
    )
    tracks = [generator.track() for _ in range(150)]
    reissues = [{"id": f"reissue{n}", "artists": [{"id": "r0"}]} for n in range(80)]
    tracks += [generator.track() | reissue for reissue in reissues]
    return {
        "playlist_requests": generator.redelivered(
            [request(generator.key("p", 16), generator.instant()) for _ in range(30)]
        ),
        "api_responses": generator.redelivered([generator.reply() for _ in range(400)]),
        "track_batches": [
            {
                "batch_id": n,
                "received_at": timestamp_at(),
                "payload": generator.text(generator.some(generator.track, 4)),
            }
            for n in range(60)
        ],
        "playlist_entries": entry_rows,
        "album_docs": [
            document_row(generator.album(), generator.instant(), doc_id=n)
            for n in range(40)
        ],
        "track_docs": [
            document_row(track, generator.instant(), doc_id=n)
            for n, track in enumerate(tracks)
        ],
    }
