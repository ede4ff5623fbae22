"""A small set of tables that is dense with edge cases. All of it, corrupt text included, is made up for the tests."""

import math
from datetime import UTC, datetime, timedelta
from itertools import combinations

import numpy as np

from tallyloom.sources.faces import EMOTIONS, NUM_PIXELS

LARGEST, SMALLEST = 2**63 - 1, -(2**63)
TAGS = ("NOUN", "VERB", "PUNCT", "NUM")


def build_edge_case_tables():
    rng = np.random.default_rng(7)
    edges = _make_links(rng)
    return {
        "edge_pairs": [(u, v, _random_timestamp(rng)) for u, v in edges],
        "edge_lines": _with_line_ids([f"{u} {v}" for u, v in edges] + EDGE_LINES),
        "text_lines": _with_line_ids(TEXT_LINES),
        "documents": [
            (i, text, [None, "en", "unknown", ""][i % 4])
            for i, text in enumerate(DOCUMENTS)
        ],
        "json_lines": _with_line_ids(JSON_LINES),
        "film_reviews": _make_reviews(),
        "tagged_sentences": _make_sentences(),
        "face_rows": _make_faces(rng),
        "sign_images": _make_signs(rng),
        "model_outputs": _outputs(rng),
        "batch_log": _make_batch_log(),
        "word_pieces": [
            (90 - 3 * i, p, p in ("the", "à"), rng.normal(size=24))
            for i, p in enumerate(PIECES)
        ],
        "head_weights": [
            (
                model,
                None,
                class_no,
                name,
                rng.normal(0, input_dim**-0.5, input_dim),
                rng.normal(0, 0.1),
            )
            for model, class_names, input_dim in [
                ("faces", EMOTIONS, NUM_PIXELS),
                ("signs", [str(label) for label in range(43)], 3072),
                ("tagger", TAGS, 24),
            ]
            for class_no, name in reversed(list(enumerate(class_names)))
        ],
        "tagger_outputs": _make_tagger_outputs(rng),
    }


EDGE_LINES = [
    *(
        "",
        " \t",
        "# 5 7",
        " \t# 1 2",
        "7",
        "from to",
        "1,2",
        "1 -> 2",
        "١ ٢",
        "1 2",
        '"1" "2"',
    ),
    *(
        "-1 2",
        "+1 +3",
        "1 -2",
        "001 0000000000000000000000004",
        "edge 2 5;",
        "1\t5",
        "2  6",
        " 3 6",
        "3 7 x",
        "4 4",
    ),
    *(
        f"{LARGEST} 1",
        f"{LARGEST + 1} 1",
        f"1 {SMALLEST}",
        "1.5 2",
        "1 2.5",
        "1 2 ",
        "9" * 20_000,
    ),
]

TEXT_LINES = [
    *(
        "",
        "  ",
        "one",
        "a  b a",
        "The cat, the hat.",
        "The cat, the hat.",
        "Été à Köln",
        "été ٣ ½ x_y",
    ),
    *(
        "tab\tinside\t7 no break em space",
        'say "hi" \\ 1\t',
        "🙂🙂 𐐀 ｂ ǅ $+<=>^`|~ — «»",
        "... !",
    ),
    " ".join(f"w{i * i % 23}" for i in range(60)),
    *["hot hot line"] * 12,
]

DOCUMENTS = [
    *TEXT_LINES,
    None,
    "two\r\nlines\nhere\rnow",
    " ".join(f"w{i % 130}" for i in range(200)),
]

JSON_LINES = [
    '{"id": 1, "score": 2, "text": "a\\n\\"b\\" \\\\ \\u00e9\\ud83d\\ude42", "user": {"name": "x"}, "tags": ["p"]}',
    *['{"id": 2, "score": 0.5, "text": "", "user": null, "tags": []}'] * 2,
    ' {"text": null, "quoted": {"text": "inner"}} ',
    '{"Text": "other case", "ID": "x"}',
    '{"text": 17, "user": {"name": true}, "tags": [1, null, {"k": [2]}]}',
    '{"text": {"z": 1, "a": [true, "s"]}, "score": 1e2}',
    *(
        "{}",
        f'{{"id": {LARGEST}}}',
        f'{{"id": {LARGEST + 1}}}',
        '{"id": "3"}',
        '{"id": 1.5}',
        '{"id": ""}',
    ),
    *(
        '{"score": "NaN"}',
        '{"score": "1"}',
        '{"score": true}',
        '{"user": "x"}',
        '{"user": []}',
        '{"tags": "p"}',
    ),
    *(
        "",
        " ",
        "17",
        "null",
        '"s"',
        '[{"text": "in array"}]',
        '{"text": "cut',
        '{"text": "ok", "id": ',
        "oops",
    ),
    *(
        '{"text": "a"} x',
        '{"text": "a"}{"text": "b"}',
        '{"text": "a"},{"text": "b"}',
        '{"text": "a"}]',
        "{'text': 1}",
    ),
]

PIECES = [
    *(
        "the",
        "à",
        "cat",
        "ca",
        "##t",
        "##ts",
        "##s",
        "un",
        "##able",
        "##ab",
        "a",
        "##a",
        "köl",
        "##n",
        "1",
        "##/",
    ),
    *("[SEP]", "[UNK]", "##2", "[PAD]", ".", "𐐨", "[CLS]"),
]


def _with_line_ids(lines):
    return [(5_000_000_000 - 7 * i, line) for i, line in enumerate(lines)]


def _random_timestamp(rng):
    hours = int(rng.integers(-4, 30 * 24))
    return (
        datetime(2025, 3, 1, tzinfo=UTC) + timedelta(hours=hours)
        if hours % 11
        else None
    )


def _make_links(rng):
    """Generate edges with interconnected hubs (two adjacent to every leaf), a chain and a heavily duplicated edge."""
    hubs = [SMALLEST, -2, 1, 2, 3, 4, 5, 3_000_000_000, LARGEST]
    edges = [pair for pair in combinations(hubs, 2) if rng.random() < 0.9]
    edges += [
        (leaf, hub)
        for leaf in range(100, 125)
        for hub in hubs
        if hub in (1, 2) or rng.random() < 0.3
    ]
    edges += [(node, node + step) for node in range(200, 208) for step in (1, 2, 3)]
    edges += [(2, 1)] * 70 + [(3, 3), (77, 77), (None, 1), (1, None), (None, None)]
    return [edges[i] for i in rng.permutation(len(edges))]


def _make_reviews():
    texts = [
        *TEXT_LINES,
        None,
        "the à , .",
        "a<br />b\nc <unk>",
        " ".join(f"w{i}" for i in range(300)),
    ]
    labels = [1, 2, 2, 1, None, 0, 3]
    return [
        (2**33 - 5 * i, "test" if i % 3 == 0 else "train", labels[i % 7], text)
        for i, text in enumerate(texts)
    ]


def _make_sentences():
    words = [
        "The",
        "cats",
        "Cat",
        "unable",
        "unabx",
        "Köln",
        "1/2",
        ".",
        "/",
        "𐐀",
        "<UNK>",
        "a" * 100,
        "a" * 101,
    ]
    rows = []
    for i in range(60):
        length = [3, 0, 70, 1, 9][i % 5]
        tokens = [words[(i + j * j) % len(words)] for j in range(length)]
        tags = [TAGS[(len(token) + (j % 7 == 6)) % 4] for j, token in enumerate(tokens)]
        rows.append(
            (
                (-1) ** i * i * 10**17,
                ["train", "test", "valid", "test"][i % 4],
                tokens,
                tags,
            )
        )
    trailing_unknown_tag_row = (7, "valid", ["cat"] * 70, ["NOUN"] * 69 + ["FOREIGN"])
    return [
        *rows,
        trailing_unknown_tag_row,
        (8, "test", ["unseen", "cat"], ["FOREIGN", "NOUN"]),
    ]


def _make_tagger_outputs(rng):
    rows = []
    for sentence_id in [99, *(sentence[0] for sentence in _make_sentences()[1:])]:
        for model in ("word", "subword"):
            ids = [
                [0, 1, 2, 0, 1, 2, None, -1, 4][choice]
                for choice in rng.integers(9, size=70)
            ]
            rows.append(
                (
                    sentence_id,
                    model,
                    [ids[:64], ids[:64], ids[:64], ids, ids[:2], [], None][
                        len(rows) % 7
                    ],
                )
            )
    return rows + rows[::3]


def _make_faces(rng):
    def make_pixels(first=None, count=NUM_PIXELS, sep=" "):
        values = [str(value) for value in rng.integers(0, 256, count)]
        return sep.join(values if first is None else [first, *values[1:]])

    usages = [
        "Training",
        "Training",
        "PublicTest",
        None,
        "Training",
        "training",
        "Training ",
        'a,"b"',
    ]
    texts = [make_pixels() for _ in range(24)] + [make_pixels()] * 3
    texts += [
        f" {make_pixels()}\n",
        make_pixels(sep="\t "),
        make_pixels(sep="\r\n"),
        make_pixels(sep="\v\f"),
        make_pixels("0" * 30 + "255"),
    ]
    texts += [
        make_pixels(invalid)
        for invalid in ("256", "-1", "+1", "1.0", "x", "٣", "1 2", str(2**64 + 1), '"')
    ]
    texts += [
        None,
        "",
        " ",
        "1 2 3",
        make_pixels(count=NUM_PIXELS + 1),
        make_pixels("x", count=5),
    ]
    rows = [
        (3 * i, [0, 2, 3, 4, 6][i % 5], text, usages[i % 8])
        for i, text in enumerate(texts)
    ]
    return rows + [
        (2**40 + i, emotion, make_pixels(), "Training")
        for i, emotion in enumerate([None, -1, 7])
    ]


def _make_signs(rng):
    sizes = [(32, 32), (1, 1), (15, 70), (90, 33), (2, 5), (48, 48)] * 3
    rows = [(h, w, rng.bytes(3 * h * w)) for h, w in sizes]
    rows += [
        (2, 2, b"short"),
        (2, 2, None),
        (None, 2, bytes(12)),
        (0, 0, b""),
        (-2, -2, bytes(12)),
    ]
    rows += [(2**31 - 1, 2**31 - 1, bytes(3))]
    labels = [0, 42, 7, 7, 1, 43, None, -1, 2]
    return [
        (10 * i, "test" if i % 4 < 2 else "train", labels[i % 9], *row)
        for i, row in enumerate(rows)
    ]


def _outputs(rng):
    edge_case_scores = [
        None,
        [],
        [1, None, 0],
        [math.nan, 0, 1],
        [math.inf, 0, 1],
        [0, -math.inf, 1],
        [2, 2, 2, 2],
        [5],
    ]
    edge_case_scores += [
        [1e300, 1e300, -1e300, 0],
        [1000, 0, 1001, -1000],
        [-0.0, 0.0, -1, -1],
    ]
    heatmaps = [
        None,
        [1, 2, 3],
        [4, 4],
        [],
        [1, None],
        [0, math.inf],
        [-0.1, 0.7, 0.3, 0.1],
    ]
    attack_configs = [
        ("none", 0.0),
        ("none", 0.5),
        ("untargeted", 0.01),
        ("targeted", 0.01),
        ("targeted", 0.03),
    ]
    rows = []
    for example_id in range(60):
        label = [0, 1, 2, 3, 2, 3, 2, None, -100, 4][example_id % 10]
        for model in ("emotion_a", "other"):
            for attack, epsilon in attack_configs[example_id % 13 == 0 :]:
                scores = rng.normal(size=4) + 2 * (
                    np.arange(4) == (label if attack == "none" else 3)
                )
                if rng.random() < 0.15:
                    scores = edge_case_scores[rng.integers(len(edge_case_scores))]
                target = [3, 3, None][example_id % 3] if attack == "targeted" else None
                heatmap = heatmaps[len(rows) % 7]
                rows.append(
                    (
                        example_id,
                        model,
                        attack,
                        epsilon,
                        target,
                        label,
                        scores,
                        heatmap,
                        _random_timestamp(rng),
                    )
                )
    return rows + rows[::4] + [rows[20]] * 300


def _make_batch_log():
    losses_by_run = {
        "ties": [[0.9], [0.7], [0.7], [0.8], [0.6]],
        "reordered": [[0.1, 0.2, 0.3], [0.3, 0.2, 0.1], [0.2, 0.3, 0.1]],
        "long": [[(n * 7 % 11 - n / 3) + 20] for n in range(1, 29)],
        "broken": [
            [math.inf],
            [math.nan, 0.5],
            [None, None],
            [None, 2.0],
            [1e300],
            [1e-30],
            [1e-31],
        ],
    }
    rows = [
        (
            run,
            epoch,
            split,
            batch,
            loss,
            correct,
            total,
            datetime(2025, 3, epoch, batch, tzinfo=UTC),
        )
        for run, losses_by_epoch in losses_by_run.items()
        for epoch, losses in enumerate(losses_by_epoch, 1)
        for batch, loss in enumerate(losses)
        for split in ("train", "valid")
        for correct, total in [
            [(0, 0), (0, 8), (None, 8), (3, 8), (3, 8), (1, 2)][(epoch + batch) % 6]
        ]
    ]
    return rows + rows[::2]
