"""Loads from real JSON files in a fresh folder, and the load error cases."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


# A made-up activity-log record for the tests.
BASE = {
    "artist": "Ana", "auth": "Logged In", "firstName": "Eve", "gender": "F", "itemInSession": 0, "lastName": "Lee",
    "length": 200.5, "level": "free", "location": "Town, ST", "method": "PUT", "page": "NextSong",
    "registration": 1540919166796.0, "sessionId": 38, "song": "Blue", "status": 200, "ts": 1541325600100,
    "userAgent": "Agent", "userId": 39,
}


def _line(**changes):
    rec = dict(BASE)
    for k, v in changes.items():
        if v is KeyError:
            rec.pop(k)
        else:
            rec[k] = v
    return json.dumps(rec, ensure_ascii=False)


@pytest.fixture(scope="module")
def log_folder():
    root = tempfile.mkdtemp(prefix="logs-")
    lines = [
        _line(),  # 1: plain
        _line(userId="39"),  # 2: quoted number
        _line(userId=""),  # 3: empty string -> NULL
        _line(userId=None),  # 4: JSON null
        _line(userId=KeyError),  # 5: missing key
        _line(sessionId="x7", extra="ignored"),  # 6: string session, extra key
    ]
    _write(root, "log_data/2018/11/2018-11-04-events.json", "\n".join(lines) + "\n")
    bad = [
        _line(userId="abc"),  # bad value
        _line(status=40000),  # out of smallint range
        _line(song="s" * 300),  # too long
        _line()[:-5],  # truncated
    ]
    _write(root, "log_data/2018/11/2018-11-05-events.json", "\n".join(bad) + "\n")
    return root


@pytest.fixture(scope="module")
def song_folder():
    root = tempfile.mkdtemp(prefix="songs-")
    song = {"num_songs": 1, "artist_id": "AR1", "artist_latitude": None, "artist_longitude": None, "artist_location": "",
            "artist_name": "Ana", "song_id": "SO1", "title": "Blue", "duration": 152.92036, "year": 0}
    _write(root, "song_data/A/B/C/TR1.json", json.dumps(song))
    _write(root, "song_data/A/B/D/TR2.json", json.dumps({**song, "song_id": "SO2", "year": "1999", "duration": "100.5", "track_id": "x"}, indent=2))
    _write(root, "song_data/A/C/D/TR3.json", json.dumps({**song, "song_id": "SO3", "title": "t" * 300}))
    _write(root, "song_data/A/C/E/TR4.json", json.dumps({**song, "song_id": "SO4", "title": "a" * 255 + "é"}))
    _write(root, "song_data/B/C/E/TR5.json", "")
    _write(root, "song_data/B/C/F/TR6.json", json.dumps(song)[:-3])
    _write(root, "song_data/B/C/G/TR7.json", json.dumps({**song, "song_id": "SO7", "year": "soon"}))
    return root


def test_command_line_lists_every_report():
    from encore.__main__ import report_jobs

    jobs = report_jobs()
    assert "" not in jobs and {"top_artists", "run_star_etl", "daily_active_users", "describe_layout"} <= set(jobs)
