"""Small versions of the standard tables, populated with edge cases.

All posts, names and malformed lines are synthetic. The timestamps span the end of daylight
saving time in Paris.
"""

import datetime
import json
import random
from pathlib import Path

from tests.support import at, make_post_line, write_tables

START = at("2019-10-25 20:00")

_WORDS = [
    *(
        "le",
        "LE",
        "été",
        "ÉTÉ",
        "été",
        "RT",
        "c'est",
        "C’EST",
        ":",
        "!",
        "-",
        "(",
        "…",
    ),
    *(
        "match",
        "Match",
        "match!",
        "fou",
        "soir",
        "3-1",
        "🔥",
        "ｚｏｋ",
        "￮",
        "@léa:",
        "null",
    ),
    *(
        "superbowl",
        "SuperBowl!",
        "ſuperbowl",
        "#SuperBowl",
        "#superbowlLIV",
        "#SuperBowl!",
    ),
    *(
        "#",
        "#Pluie",
        "#pluie",
        "#orage",
        "#Vent",
        "#vent,",
        "a#b",
        "#stop",
        "#grêle",
        "sans",
    ),
    *(
        "Kansas",
        "kansas city",
        "Kansas City",
        "City Hall",
        "Kansas-City Hall",
        "Marie Dupont",
    ),
    *(
        "Saint Jean de Luz",
        "Jean",
        "Bora Bora Bora",
        "NFL",
        "l'NFL.",
        "Émile Zola",
        "Émile Zola",
    ),
    *(
        "bravo",
        "Superbe",
        "horrible",
        "horrible.",
        "bof?",
        "breaking",
        "News",
        "https://a.example/x",
    ),
]
_SEPARATORS = [" "] * 12 + ["  ", "\n", " \n ", "\t", "\r\n", " ", ". ", "\x0b"]
_EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \n ",
    "\n",
    "...",
    " . ! ",
    "\t",
    " #Pluie  #pluie ",
    "superbowl  ",
]

_CREATED_AT_FIELD = '"created_at":"Sat Oct 26 01:00:00 +0000 2019"'
_EDGE_CASE_POST_LINES = [
    *("", " ", "\t\r", "[]", "null", "7", '"text"', "{}", "connection lost"),
    '{"limit":{"track":3}}',
    '{"limit":null,"delete":null}',
    '{"delete":7}',
    '{"delete":{"status":{"id":"12"}}}',
    f'{{{_CREATED_AT_FIELD},"text":"#SuperBowl cut',
    f'{{{_CREATED_AT_FIELD},"text":"#SuperBowl"}} and more',
    f'{{{_CREATED_AT_FIELD},"text":"#SuperBowl"}}{{{_CREATED_AT_FIELD},"text":"twice"}}',
    f'[{{{_CREATED_AT_FIELD},"text":"#SuperBowl"}}]',
    f'{{{_CREATED_AT_FIELD},"text":"#SuperBowl"}}]',
    f"{{{_CREATED_AT_FIELD},'text':'#SuperBowl'}}",
    *(
        f'{{{_CREATED_AT_FIELD},"text":{text},"user":{{"name":{name}}}}}'
        for value in ("12", "-1.5e400", "true", "{}", " [1]")
        for text, name in (
            (value, '"a"'),
            (json.dumps(value.strip()), value),
            ('"a"', f'"{value}"'),
        )
    ),
    '{"delete":[{"status":{"id":12}}]}',
    json.dumps({"delete": json.dumps({"status": {"id": 12}})}),
    f'{{{_CREATED_AT_FIELD},"text":["#SuperBowl"]}}',
    f'{{{_CREATED_AT_FIELD},"text":null}}',
    f'{{{_CREATED_AT_FIELD},"TEXT":"#SuperBowl"}}',
    f'{{"retweeted_status":{{{_CREATED_AT_FIELD},"text":"#SuperBowl"}}}}',
    f' {{ {_CREATED_AT_FIELD} ,\r"text" : "#SuperBowl padded" }}\r',
    f'{{"id":"","user":"",{_CREATED_AT_FIELD},"text":"#SuperBowl"}}',
    f'{{"id":{2**64},"user":[{{"id":1}}],{_CREATED_AT_FIELD},"text":"#SuperBowl"}}',
    f'{{{_CREATED_AT_FIELD},"text":"#SuperBowl","id":"5","user":"nobody"}}',
    f'{{"id":1.5,"user":{{"id":[1],"name":7}},{_CREATED_AT_FIELD},"text":"\\u0023SuperBowl \\ud83d\\udd25"}}',
    f'{{{_CREATED_AT_FIELD},"text":"#SuperBowl with a notice","id":3,"limit":1}}',
    *(
        json.dumps({"id": 9, "text": "#SuperBowl", "created_at": created_at})
        for created_at in (
            "Mon Oct 25 21:30:00 -0530 2019",
            "Sat Feb 30 00:00:00 +0000 2019",
            "Sat Oct 26 25:00:00 +0000 2019",
            "Sat Oct 26 01:00:00 +0000 2019 ",
            "Oct 26 01:00:00 +0000 2019",
            "2019-10-26T01:00:00Z",
            "",
            1572051600,
        )
    ),
]
_EDGE_CASE_SERIES_LINES = [
    "",
    " ",
    "# 1 1:5",
    "bin,count",
    "3 1:",
    "3 1:n/a",
    "3 1:-4",
    "3  1:4",
    "3 2:4",
    "3 1:4\r",
]
_EDGE_CASE_SERIES_LINES += [
    "3 1:1e3",
    "٣ 1:4",
    ".5 1:4",
    " 7 ",
    "7.0",
    "  8.0 1:2.5 ",
    "007 1:010",
]


def _generate_text(rng: random.Random) -> str | None:
    if rng.random() < 0.08:
        return rng.choice(_EDGE_CASE_TEXTS)
    n_words = 400 if rng.random() < 0.005 else rng.randint(1, 12)
    text = "".join(rng.choice(_WORDS) + rng.choice(_SEPARATORS) for _ in range(n_words))
    return rng.choice([text[:-1], text])


def _time(rng: random.Random, progress: float) -> datetime.datetime:
    delay = rng.choice([0] * 12 + [1, 60, 61, 7200, 7201, 90_000])
    return START + datetime.timedelta(seconds=int(progress * 330) * 600 - delay)


def _posts(rng: random.Random, n_posts: int) -> list[tuple]:
    posts = []
    for i in range(n_posts):
        created_at = _time(rng, i / n_posts) + datetime.timedelta(
            seconds=rng.choice([0, 0, 0, 0.75])
        )
        author_id = rng.choice([None, 7, 7, 7, *range(-2, 20)])
        author_name = rng.choice([None, "", 'Léa "L", officiel'])
        created_at = None if rng.random() < 0.04 else created_at
        posts.append(
            (
                i * 3 - 50,
                rng.randint(-5, n_posts),
                created_at,
                author_id,
                author_name,
                _generate_text(rng),
            )
        )
    return rng.sample(posts, n_posts)


def _generate_post_lines(rng: random.Random, n_posts: int) -> list[tuple]:
    lines = [(rng.random(), line) for line in _EDGE_CASE_POST_LINES]
    for i in range(n_posts):
        post_id = rng.choice([None, *rng.choices(range(n_posts), k=20)])
        created_at = _time(rng, i / n_posts).strftime("%Y-%m-%d %H:%M:%S")
        line = make_post_line(
            post_id, created_at, _generate_text(rng), user={"id": i % 9, "name": "Noé"}
        )
        if rng.random() < 0.03:
            line = json.dumps({"delete": {"status": {"id": post_id}}})
        lines += [(i / n_posts, line)] * rng.choice([1] * 20 + [2])
    days = [datetime.date(2019, 10, day) for day in (25, 26, 28)]
    numbered_lines = [
        (3 * line_no, days[int(progress * 3)], line)
        for line_no, (progress, line) in enumerate(sorted(lines))
    ]
    return rng.sample(numbered_lines, len(numbered_lines))


def _generate_series_counts(rng: random.Random) -> list[tuple]:
    counts_by_label = {
        "constant": [4] * 30,
        "one hour": [9],
        "zeros": [0, None, -3, 0],
        "tie": [0, 1, 2],
        "large tie": [10**12, 2 * 10**12, 3 * 10**12],
        "thirds": [1, 1, 1, 4, 7, 7, 7],
        "": [1, 50],
        "line\nbreak": [2, 3],
        "line break": [5, 3],
    }
    for label in ("#Pluie", "#pluie", "a, b", "#superbowl", "dawn", "dusk"):
        peak_hour = rng.randrange(24)
        counts_by_label[label] = [
            rng.choice(
                [0, 1, 2, 3, None] if (hour - peak_hour) % 24 > 5 else [9, 14, 30, 90]
            )
            for hour in range(rng.randint(80, 130))
        ]
    records = [
        (
            label,
            START + datetime.timedelta(hours=hour, minutes=rng.choice([0, 15, 45])),
            bin_width,
            count,
        )
        for label, counts in counts_by_label.items()
        for hour, count in enumerate(counts)
        for bin_width in [rng.choice([3600, 3600, 900, None])]
        if len(counts) < 50 or rng.random() < 0.85
    ]
    return records + [row for row in records if row[0] == "a, b"]


def _generate_series_lines(rng: random.Random) -> list[tuple]:
    points = [f"{i} 1:{int(rng.paretovariate(1.2))}" for i in range(150)]
    lines = rng.sample(
        points + _EDGE_CASE_SERIES_LINES, len(points) + len(_EDGE_CASE_SERIES_LINES)
    )
    return [
        (7 * line_no, rng.choice(["b.txt", "a/é 1.txt", ""]), line)
        for line_no, line in enumerate(lines)
    ]


def _generate_labelled_sentences() -> list[tuple]:
    def make_entity(pos, n_words, entity_type) -> dict:
        return {"pos": pos, "n_words": n_words, "entity_type": entity_type}

    examples = [
        ("bravo Marie Dupont", 4, [make_entity(1, 2, "PER")]),
        (
            "horrible soir à Kansas",
            0,
            [make_entity(3, 1, "LOC"), make_entity(3, 2, "OUT")],
        ),
        ("le match", 2, []),
        (
            "bof",
            9,
            [
                make_entity(None, 1, "OUT"),
                make_entity(0, None, "OUT"),
                make_entity(0, 1, None),
                None,
            ],
        ),
        (
            "fou",
            None,
            [
                make_entity(-1, 2, "OUT"),
                make_entity(0, 0, "OUT"),
                make_entity(2**31 - 1, 2**31 - 1, "OUT"),
            ],
        ),
        ("", 2, None),
        ("🔥 …", 3, []),
    ]
    folds = ["train"] * 4 + ["test", "spare"]
    rows = [(fold, *example) for fold in folds for example in examples]
    return [(i, *row) for i, row in enumerate(rows)]


def _generate_embeddings(rng: random.Random) -> list[tuple]:
    vectors = [[rng.gauss(i % 4, 0.3) for _ in range(64)] for i in range(40)]
    vectors += [vectors[0]] * 20 + [None, [], [0.0] * 63, [0.0] * 65]
    vectors += [
        [invalid_value] + [0.0] * 63
        for invalid_value in (None, float("nan"), float("inf"), float("-inf"))
    ]
    return [(vec_id, vector, None) for vec_id, vector in enumerate(vectors)]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Write the edge-case tables and return their directory."""
    rng = random.Random(seed)
    return write_tables(
        output_dir,
        posts=_posts(rng, 900),
        post_lines=_generate_post_lines(rng, 1300),
        series_counts=_generate_series_counts(rng),
        series_lines=_generate_series_lines(rng),
        labelled_sentences=_generate_labelled_sentences(),
        embeddings=_generate_embeddings(rng),
        stop_words=[
            [line] for line in ("le\r", "LE", "", " ", "Été\tsans \x0b#STOP\r", "a b")
        ],
        topic_tags=[
            *[
                ("#superbowl", tag)
                for tag in ("#SuperBowl", "#SUPERBOWL", "#SuperBowlLIV")
            ],
            *[
                ("météo / a, b", tag)
                for tag in ("#pluie", "#pluie", "#Orage", "#vent ", None, "")
            ],
            *[
                ("", "#orage"),
                ("no hash", "fou"),
                ("dots", "..."),
                ("unused", "#rien"),
                ("void", None),
            ],
        ],
        track_phrases=[
            [phrase]
            for phrase in (
                None,
                "",
                " ",
                "breaking",
                "Breaking",
                " news  breaking ",
                "fou fou",
                "jamais",
            )
            for _ in range(2)
        ],
        gazetteer=[
            *[
                ("Kansas", "LOC"),
                ("Kansas City", "LOC"),
                ("KANSAS-CITY", "ORG"),
                ("City Hall", "MISC"),
            ],
            *[
                ("Marie Dupont", "PER"),
                ("Marie Dupont", "MISC"),
                ("Marie Dupont", "PER"),
            ],
            *[
                ("Saint-Jean-de-Luz", "LOC"),
                ("Jean", "PER"),
                ("Bora Bora", "LOC"),
                ("Hall", "PER"),
            ],
            *[("NFL", "ORG"), ("Émile Zola", "PER"), ("", "PER"), (" - ", "LOC")],
        ],
        lexicon=[
            *[
                ("bravo", 1),
                ("SUPERBE", 2),
                ("superbe", -2),
                ("horrible", -2),
                ("horrible", None),
            ],
            *[("bof", 0), ("fou", None), ("le match", 2), ("été", 1)],
        ],
    )
