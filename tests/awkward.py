"""Small edge-case tables: nulls, ties, duplicates, ids shared across entity types and unusual text.

All data is synthetic, including the deliberately malformed lines and documents.
"""

import json
import math
import random

from tests.support import at, event, to_json_line

# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_IDS = [None, "", "shared", "usr_1 ", "USR_1", "é", "é", "～", "\U0001f6b2"]
USERS = [f"usr_{number}" for number in range(45)]
SELLERS = [f"sel_{number}" for number in range(8)]
PRODUCTS = [f"prod_{number}" for number in range(40)]
EDGE_CASE_ACTIONS = [
    None,
    "",
    "PROPOSE",
    "aime",
    "a/b=c",
    "__HIVE_DEFAULT_PARTITION__",
    "x" * 300,
]
EDGE_CASE_PRICES = [None, math.nan, math.inf, -math.inf, 0.0, -1.0, 0.125, 4e9]
CATEGORIES = [("Vélos", 10.0, 20.0), ("Livres & BD", 3.0, 12.0)]
# Event times cluster around these offsets to hit session gap and window boundaries exactly.
TIME_OFFSETS_SECONDS = [
    0,
    1800,
    3600,
    7200,
    86_390,
    86_400 * 2,
    86_400 * 3,
    86_400 * 8,
    86_400 * 9,
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "event_history": _generate_events(rng),
        "event_lines": _generate_lines(rng),
        "graph_nodes": _generate_nodes(rng),
        "graph_edges": _generate_edges(rng),
        "snapshot_docs": _generate_documents(rng),
        "node_positions": [
            (node_id, rng.uniform(-5, 5), rng.uniform(-5, 5))
            for node_id in [*USERS[5:], *PRODUCTS[::2], *EDGE_CASE_IDS[1:], "unused"]
        ],
        "category_ranges": CATEGORIES,
    }


def _sample_skewed(rng: random.Random, typical_values: list, edge_cases: list):
    """Sample a value, favouring the first three typical values to create hot keys."""
    return rng.choice(
        rng.choices([typical_values[:3], typical_values, edge_cases], [5, 4, 1])[0]
    )


def _generate_events(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(900):
        offset_seconds = rng.choice(TIME_OFFSETS_SECONDS) + rng.choice(
            [0, 0, 0.5, 9.999999, 10, 20, 30, 45]
        )
        rows.append(
            event(
                None if rng.random() < 0.03 else offset_seconds,
                _sample_skewed(rng, USERS, EDGE_CASE_IDS),
                _sample_skewed(rng, PRODUCTS, EDGE_CASE_IDS),
                _sample_skewed(rng, SELLERS, EDGE_CASE_IDS),
                _sample_skewed(rng, ["AIME", "VOUT", "ACHAT"], EDGE_CASE_ACTIONS),
                price=_sample_skewed(rng, [10.0, 12.0, 20.0, 25.5], EDGE_CASE_PRICES),
                user_city=_sample_skewed(
                    rng, ["Lyon", "Lille"], [None, "", 'a "b"\r\nc \\']
                ),
                product_cat=_sample_skewed(
                    rng, ["Vélos", "Livres & BD"], [None, "", "Vélos"]
                ),
                batch_id=int(offset_seconds) // 5 + rng.choice([-3, 0, 0, 1, 4, 9000]),
            )
        )
    rows.append(event(5, "lonely", None, None))
    rows.append(event(5, None, "untouched", None, product_cat=None))
    duplicates = rng.sample(rows, 40)
    return [
        *rows,
        *duplicates,
        *({**row, "batch_id": 200_000} for row in duplicates[:20]),
    ]


def _generate_lines(rng: random.Random) -> list[tuple]:
    valid_line = to_json_line(event())
    lines = [
        to_json_line(row)
        for row in _generate_events(rng)
        if row["price"] is None or math.isfinite(row["price"])
    ]
    lines += [
        "",
        " ",
        "null",
        "{}",
        "PING",
        "12",
        f"[{valid_line}]",
        valid_line[:-1],
        valid_line[:40],
        f" {valid_line} ",
    ]
    lines += [
        valid_line + valid_line,
        f"{valid_line} trailing",
        f"{valid_line},{valid_line}",
        valid_line.replace('"', "'"),
    ]
    lines += [
        valid_line.replace("10.0", price)
        for price in ('"10.0"', '"NaN"', "true", "7", "[1]")
    ]
    lines += [
        valid_line.replace('"usr_1"', "17"),
        valid_line.replace("seller_id", "Seller_Id"),
    ]
    lines.append(
        json.dumps({"extra": {"price": 1, "user_id": "inner"}, "user_id": "usr_2"})
    )
    lines += [
        to_json_line(event(timestamp_text=text))
        for text in (
            "2024-01-01T02:00:05+02:00",
            "2023-12-31T20:30:05.25-03:30",
            "2024-01-01T00:00:05",
            "2024-13-41T00:00:00Z",
            "2023-02-29T00:00:00Z",
            "01/02/2024 10:00",
            "2024",
            "10:00:00",
            "now",
        )
    ]
    line_numbers = rng.sample(range(-50, 5000), len(lines))
    return [
        (line_number, at(rng.choice([0, 1799, 1800, 9000])), line)
        for line_number, line in zip(line_numbers, lines)
    ]


def _generate_nodes(rng: random.Random) -> list[tuple]:
    keys = [(node_id, "user") for node_id in USERS[2:]] + [
        (node_id, "seller") for node_id in SELLERS
    ]
    keys += [(node_id, "product") for node_id in PRODUCTS[:-2]] + [("island", "user")]
    node_types = ["user", "seller", "product", None, "shop", "User", ""]
    keys += [
        (node_id, node_type)
        for node_id in EDGE_CASE_IDS
        for node_type in rng.sample(node_types, 3)
    ]
    keys += [("twice", "user"), ("twice", None)]
    degrees = [None, 0, 1, 3, 5, 5, 9, 40, 2**62]
    return [(*key, *(rng.choice(degrees) for _ in range(3))) for key in keys]


def _generate_edges(rng: random.Random) -> list[tuple]:
    keys = [
        (
            _sample_skewed(rng, USERS, EDGE_CASE_IDS + PRODUCTS[:2]),
            _sample_skewed(rng, PRODUCTS, EDGE_CASE_IDS + USERS[:2]),
            _sample_skewed(rng, ["AIME", "VOUT", "ACHAT"], EDGE_CASE_ACTIONS),
        )
        for _ in range(600)
    ]
    keys += [
        (
            _sample_skewed(rng, SELLERS, EDGE_CASE_IDS),
            _sample_skewed(rng, PRODUCTS, EDGE_CASE_IDS),
            "PROPOSE",
        )
        for _ in range(90)
    ]
    keys += [
        (user, product, "AIME")
        for user in ("twin_a", "twin_b")
        for product in PRODUCTS[:7]
    ]
    keys += [("twin_b", product, "VOUT") for product in PRODUCTS[7:10]]
    keys += [
        ("shared", "shared", "AIME"),
        ("loop", "loop", None),
        ("far_a", "far_b", "AIME"),
    ]
    keys += [("half", None, "AIME")]
    return [(*key, rng.choice([-1, 0, 1, 1, 1, 2, 7])) for key in dict.fromkeys(keys)]


def _generate_documents(rng: random.Random) -> list[tuple]:
    def drop_random_fields(fields: dict) -> dict:
        return {key: value for key, value in fields.items() if rng.random() < 0.9}

    def generate_document() -> str:
        node_keys = ("id", "type", "inDegree", "outDegree", "count")
        edges = rng.choices(_generate_edges(random.Random(1))[:60], k=50)
        snapshot = {
            "batch_id": rng.randrange(100),
            "nodes": [
                drop_random_fields(dict(zip(node_keys, node)))
                for node in _generate_nodes(rng)
            ],
            "edges": [
                drop_random_fields(dict(zip(("source", "target", "type", "weight"), e)))
                for e in edges
            ],
        }
        return json.dumps(drop_random_fields(snapshot))

    texts = [generate_document() for _ in range(12)]
    texts += [None, "", "{}", "[]", "null", '{"Nodes": [{"id": "a"}], "edges": null}']
    texts += [texts[0], texts[1][:-1], texts[2][:500], texts[3] + "}"]
    rng.shuffle(texts)
    return [(n, n % 4, at(rng.randrange(4)), text) for n, text in enumerate(texts)]
