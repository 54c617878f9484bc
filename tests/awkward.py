"""Generate a small synthetic data folder that covers edge cases.

Values are drawn from low-cardinality pools, so ties and duplicates are frequent. Timestamps fall on or near the
boundaries used by the queries (15, 30, 60, 120, 300 and 1800 seconds, hours and days), and any column can be null.
"""

import json
import random

from tests.support import (
    BASE_MIDNIGHT_TS,
    to_json_line,
    make_stream_record,
    write_data_folder,
)

WORDS = [
    ("good", "valence", 1.9),
    ("bad", "valence", -1.9),
    ("nice", "valence", 0.1),
    ("fine", "valence", 0.2),
    ("meh", "valence", -0.3),
    (":d", "valence", 2.3),
    ("😡", "valence", -3.2),
    ("très", "degree", 0.293),
    ("barely", "degree", -0.293),
    ("not", "negation", -0.74),
]
EMOTES = [("Yay", 0.4), ("Sob", -0.5), ("Hmm", 0.1)]

_ROOMS = (
    [("alpha", 1)] * 6
    + [("beta", 2)] * 3
    + [("βeta", 2), ("gamma", 3), ("gamma", 4), ("😀", 5), ("ｚ", 6)]
)
_EDGE_CASE_ROOMS = [
    ("", 3),
    (None, 1),
    ("alpha", 0),
    ("gamma", -1),
    ("beta", None),
    ("nowhere", 0),
    (None, None),
]
_MESSAGE_TYPES = ["chat"] * 14 + [
    "cheer",
    "cheer",
    "raid",
    "raid",
    "sub",
    "resub",
    "subgift",
    "CHAT",
    "",
    None,
]
_MESSAGE_BODIES = [
    ("Yay", "1:0-2"),
    ("Yay Sob Yay", "2:4-6/1:0-2,8-10"),
    ("😡 Hmm BAD!!", "3:2-4"),
    ("Wave good", "4:0-3,9-2"),
    ("Yay", "junk/1:x-y,0-99"),
    (" Same\tLINE ", ""),
    ("same line", None),
    ("not très good but :D ???", ""),
    ("nice fine meh!", ""),
    ("", ""),
    (None, "1:0-2"),
]
_TIME_OFFSETS_SECONDS = [0] * 8 + [
    0.001,
    1,
    14.999,
    15,
    30,
    30.001,
    60,
    90,
    120,
    240,
    299.999,
    300,
    360,
    600,
    870,
    900,
    2700,
    3600,
]


def _random_timestamp(rng, days):
    if rng.random() < 0.03:
        return None
    return (
        BASE_MIDNIGHT_TS
        + 86_400 * rng.choice(days)
        + rng.choice([1, 1, 1, -1]) * float(rng.choice(_TIME_OFFSETS_SECONDS))
    )


def _random_payload(rng, msg_type):
    if msg_type == "raid":
        viewer_count = rng.choice(
            ["12", "007", 12, 40, "-3", "3.5", "n/a", "", "99999999999", None]
        )
        return {
            "login": rng.choice(
                ["alpha", "beta", "gamma", "😀", "outside", "", 5, None]
            ),
            "viewerCount": viewer_count,
        }
    if msg_type == "subgift":
        return {"recipientId": rng.choice([str(rng.randrange(60))] * 5 + ["", 3, None])}
    return rng.choice(
        [{}] * 12
        + [{"a.b": [1, {"c": 'é"\\'}], "A": True, "viewerCount": "8"}, [1], None]
    )


def _random_chat_row(rng, days):
    channel, room_id = rng.choice(_ROOMS * 3 + _EDGE_CASE_ROOMS)
    text, emotes = rng.choice(_MESSAGE_BODIES)
    msg_type = rng.choice(_MESSAGE_TYPES)
    return {
        "ts": _random_timestamp(rng, days),
        "channel": channel,
        "room_id": room_id,
        "msg_type": msg_type,
        "user_id": rng.choice(["0"] * 10 + [str(rng.randrange(40))] * 18 + ["", None]),
        "display_name": rng.choice(["someone", None]),
        "text": text,
        "emotes": emotes,
        "is_sub": rng.choice([False, False, True, None]),
        "is_mod": rng.choice([False, True, None]),
        "bits": rng.choice([0, 0, 0, 100, 2**31 - 1, -5, None]),
        "event_info": _random_payload(rng, msg_type),
    }


def _random_heartbeat_row(rng, days):
    return {
        "ts": _random_timestamp(rng, days),
        "channel": rng.choice(_ROOMS + _EDGE_CASE_ROOMS[:2] + [("silent", None)])[0],
        "viewer_count": rng.choice([0, 1, 50, 50, 200, 2**31 - 1, None]),
        "game": rng.choice(["Chess", "chess", "物語", "", None]),
        "title": rng.choice(["día 2", None]),
        "started_at": rng.choice(
            ["2026-01-01T00:00:00Z"] * 3 + ["2026-01-02T00:00:00Z", "soon", "", None]
        ),
    }


def _maybe_corrupt_row(rng, row):
    """Return the row unchanged or, occasionally, a variant: wrong type, missing fields, truncated JSON or a non-object."""
    mistyped_row = {
        **row,
        rng.choice(list(row)): rng.choice(["many", 1.5, True, [1], 2**40]),
    }
    partial_row = {name: value for name, value in row.items() if rng.random() < 0.5}
    malformed_rows = [
        {**mistyped_row, "ts": row["ts"]},
        {**row, "user_id": 3},
        partial_row,
        json.dumps(row)[:-9],
        "",
        "  ",
        "[1]",
        {},
    ]
    return rng.choice([row] * 30 + malformed_rows)


def _generate_landing_lines(rng, resent_rows):
    chat_files = [
        "chat_a.jsonl",
        "data/chat_a.jsonl",
        "_inbox/partner-1/data/chat_b.jsonl",
        "x/.y/chat_é 1+%41.jsonl",
    ]
    viewer_files = ["viewers_a.jsonl", "_inbox/partner-1/data/viewers_b.jsonl"]
    unexpected_files = [
        "Chat_a.JSONL",
        "chat_a.jsonl.tmp",
        "backup/c/viewers_a.jsonl",
        "data/viewers_demo.jsonl",
    ]
    rows_by_path = {
        path: [_random_chat_row(rng, [1, 9, 16]) for _ in range(40)]
        + rng.sample(resent_rows, 15)
        for path in chat_files
    }
    rows_by_path |= {
        path: [_random_heartbeat_row(rng, [16]) for _ in range(30)]
        for path in viewer_files + unexpected_files
    }
    return [
        (path, line_number, to_json_line(_maybe_corrupt_row(rng, row)))
        for path, rows in rows_by_path.items()
        for line_number, row in enumerate(rows, start=1)
    ]


def _generate_stream_records(rng):
    """Generate deliveries that interleave in ``seq``, sometimes share a second, and span more than the retention period."""
    arrival_offsets = [
        0,
        0.5,
        1,
        15,
        299,
        300,
        599.9,
        600,
        1200,
        2099,
        2100,
        2369,
        2385,
        2399.2,
        2399.6,
        2400,
    ]
    payloads, records = [], []
    for position in range(480):
        new_row = (
            _random_heartbeat_row(rng, [0])
            if rng.random() < 0.15
            else _random_chat_row(rng, [0])
        )
        payloads.append(
            rng.choice(payloads)
            if payloads and rng.random() < 0.1
            else _maybe_corrupt_row(rng, new_row)
        )
        delivery = min(position // 30 + rng.choice([0, 0, 1]), len(arrival_offsets) - 1)
        records.append(
            make_stream_record(
                position**2,
                payloads[-1],
                delivery,
                BASE_MIDNIGHT_TS + arrival_offsets[delivery],
            )
        )
    return [
        *records,
        make_stream_record(2, b'{"text": "\xff"}', 0),
        {**make_stream_record(3, {}, 0), "payload": "%%lost%%"},
    ]


def _generate_metrics_store_items(rng):
    items = []
    for channel in ("alpha", "beta", "gamma", "😀", "ｚ", ""):
        for age in rng.sample(
            [0, 1, 14, 15, 16, 30, 31, 62, 94, 299, 300, 301, 1799, 1800, 1801, 2500], 9
        ):
            window_ts = BASE_MIDNIGHT_TS + 1 - age
            common_fields = {
                "window_s": window_ts,
                "expire_at": rng.choice([window_ts + 1800] * 5 + [None]),
            }
            chat_metrics = {
                "msg_count": rng.choice([0, 1, 1, 8, None]),
                "sent_sum": rng.choice([0.1, -0.333333, None]),
                "avg_sentiment": rng.choice([0.05, -0.05, 0.001, 0.9, None]),
                "top_emote": rng.choice([*"abcdefghi", "", None]),
            }
            viewer_metrics = {
                "channel_name": rng.choice([channel, channel, "alpha", "", None]),
                "viewers": rng.choice([0, 1, 200, None]),
                "game": rng.choice(["Chess", None]),
            }
            items += [
                {"channel": channel, **common_fields, **chat_metrics},
                {"channel": f"#viewers#{channel}", **common_fields, **viewer_metrics},
            ]
    return rng.sample(items, 85)


def write_edge_case_data_folder(folder, seed=1):
    rng = random.Random(seed)
    days = [0, 0, 0, 1, 2, 7, 8, 9, 15]
    rows = [_random_chat_row(rng, days) for _ in range(900)]
    rows += [
        {**row, "channel": "beta", "room_id": 2, "emotes": "1:0-2"}
        for row in rng.sample(rows, 40)
    ]
    rows += [{**row, "is_sub": None} for row in rng.sample(rows, 40)] + rng.sample(
        rows, 40
    )
    resent_rows = rows[:60] + [{**row, "channel": "aardvark"} for row in rows[60:120]]

    def serialize_event_info(row):
        event_json = (
            None if row["event_info"] is None else json.dumps(row["event_info"])
        )
        return {
            **row,
            "event_info": (
                event_json[:-1] if event_json and rng.random() < 0.03 else event_json
            ),
        }

    return write_data_folder(
        folder,
        chat_raw=[serialize_event_info(row) for row in rows],
        viewers_raw=[_random_heartbeat_row(rng, days) for _ in range(500)],
        landing_lines=_generate_landing_lines(rng, resent_rows),
        stream_records=_generate_stream_records(rng),
        metrics_store=_generate_metrics_store_items(rng),
        word_lexicon=WORDS,
        emote_weights=EMOTES,
    )
