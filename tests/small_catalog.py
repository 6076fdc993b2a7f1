"""Test data with one playlist, four albums and seven tracks, small enough to verify by hand."""

from __future__ import annotations

from tests.support import album, playlist, reply, request, track

ALBUMS = {
    "al1": album(
        "al1",
        ["t1", "t2", "t3"],
        ["Ada", "Bo"],
        release_date="2020-03-15",
        popularity=70,
    ),
    "al2": album("al2", ["t4", "t5"], ["Various"], release_date="1999", popularity=40),
    "al3": album("al3", ["t6", None], [], release_date="2005-07"),
    "al4": album("al4", [], ["Bo"], release_date="2010-01-01", popularity=10),
}

TRACKS = {
    "t1": track(
        "t1", "al1", ["ada", "bo"], track_number=1, duration_ms=215_999, popularity=80
    ),
    "t2": track(
        "t2", "al1", ["bo"], track_number=2, duration_ms=180_000, popularity=20
    ),
    "t4": track("t4", "al2", ["ada"], track_number=1, duration_ms=1_500),
    "t5": track(
        "t5", "al2", ["bo"], track_number=2, duration_ms=240_000, popularity=30
    ),
    "t6": track("t6", "al3", [], track_number=1, duration_ms=60_000, popularity=0),
    "t7": track("t7", "al4", ["bo"], track_number=1, duration_ms=90_000, popularity=20),
    "t8": track(
        "t8", "al5", ["ada"], track_number=1, duration_ms=120_000, popularity=65
    ),
}

PLAYLISTS = {
    "p1": playlist(*map(TRACKS.get, ["t1", "t2", "t1", None, "t4", "t6", "t7", "t8"]))
}

DOCUMENTS = {"playlists": PLAYLISTS, "albums": ALBUMS, "tracks": TRACKS}

EXPECTED_FEATURES = [
    ("t1", None, "Ada", None, "2020-03-15", 215.999, 80, 1, 2020),
    ("t2", None, "Ada", None, "2020-03-15", 180.0, 20, 2, 2020),
    ("t4", None, "Various", None, "1999", 1.5, None, 1, 1999),
    ("t5", None, "Various", None, "1999", 240.0, 30, 2, 1999),
    ("t6", None, None, None, "2005-07", 60.0, 0, 1, 2005),
]


def make_api_traffic() -> dict[str, list[dict]]:
    """Build playlist requests and API responses. Album al5 and track t3 return 404."""
    successful = [
        reply(endpoint, resource_id, document)
        for endpoint, documents in DOCUMENTS.items()
        for resource_id, document in documents.items()
    ]
    not_found = [reply("albums", "al5", status=404), reply("tracks", "t3", status=404)]
    return {
        "playlist_requests": [request("p1"), request("p1")],
        "api_responses": successful + not_found,
    }
