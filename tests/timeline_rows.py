"""Small made-up timeline rows for tests: re-landings, exact copies, odd values."""

from __future__ import annotations

from plumage.schema import TIMELINE


def tweet(i: int, stamp: int, tags=("Rail",), lang="en", text=None, created=None, author=None,
          mentions=(), with_entities=True):
    ents = None
    if with_entities:
        ents = {
            "hashtags": [{"start": 0, "end": 4, "tag": t} for t in tags] if tags is not None else None,
            "annotations": [{"start": 0, "end": 1, "probability": 0.5, "type": "Place", "normalized_text": f"P{i % 3}"}]
            if i % 2 else None,
            "mentions": [{"start": 0, "end": 1, "username": f"u{m}", "id": str(m)} for m in mentions] or None,
            "urls": [{"start": 0, "end": 1, "url": f"https://s.example/{i}", "expanded_url": f"https://www.Ex{i % 2}.org/x",
                      "display_url": None, "title": None, "description": None, "unwound_url": None,
                      "status": 200 if i % 3 else None, "images": None}] if i % 4 == 0 else None,
        }
    s = str(stamp)
    return {
        "id": str(1_000 + i), "text": text if text is not None else f"tweet {i} {'good' if i % 2 else 'bad'}",
        "lang": lang, "author_id": author or str(10 + i % 4),
        "created_at": created or f"2024-01-0{1 + i % 3}T0{i % 10}:15:00.000Z",
        "ingested_at_int": stamp, "entities": ents,
        "partition_0": s[0:4], "partition_1": str(int(s[4:6])), "partition_2": str(int(s[6:8])),
        "partition_3": str(int(s[8:10])), "partition_4": str(int(s[10:12])),
    }


def increments():
    """Three landing runs; later runs re-land some tweets, one with changed tags, plus exact copies."""
    first = [tweet(i, 20240102031000, tags=("Rail", "rail") if i % 2 else ("Bus",), mentions=(i % 5, 7)) for i in range(12)]
    second = [tweet(i, 20240102061000, tags=("Tram",)) for i in range(10, 18)]
    second += [tweet(3, 20240102061000, tags=("Ferry",), mentions=(1,))]
    third = [tweet(i, 20240105091000, lang=["de", None, "EN", "ar"][i % 4]) for i in range(16, 22)]
    third += [dict(third[0])]
    third += [tweet(30, 20240105091000, with_entities=False, created="not a date")]
    return [first, second, third]


def frame(spark, rows):
    return spark.createDataFrame(rows, TIMELINE)
