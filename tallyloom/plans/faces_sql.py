"""DuckDB SQL equivalents of the plans in :mod:`tallyloom.plans.faces`."""

_EMOTIONS = "['Angry', 'Disgust', 'Fear', 'Happy', 'Sad', 'Surprise', 'Neutral']"

FACES = rf"""
WITH checked AS MATERIALIZED (
    SELECT row_id, emotion, if(usage = 'Training', 'train', 'test') AS split, len(fields)::INT AS n_values,
           list_transform(fields, lambda f: if(regexp_full_match(f, '[0-9]+'), try_cast(f AS UTINYINT), NULL)::INT)
               AS levels,
           CASE WHEN pixels IS NULL THEN 'no_pixels'
                WHEN n_values <> 2304 THEN 'wrong_length'
                WHEN list_count(levels) <> 2304 THEN 'bad_value'
                WHEN emotion IS NULL OR emotion NOT BETWEEN 0 AND 6 THEN 'bad_emotion' END AS reason
    FROM (SELECT *, regexp_extract_all(pixels, '[^ \t-\r]+') AS fields FROM face_rows)),
pictures AS MATERIALIZED (FROM checked WHERE reason IS NULL OR reason = 'bad_emotion'),
faces AS (SELECT *, {_EMOTIONS}[emotion + 1] AS class_name FROM checked WHERE reason IS NULL)"""

SCORED_IMAGES = f"""{FACES},
logits AS (
    SELECT row_id, class_no, class_name,
           bias + list_dot_product(weights, list_transform(levels, lambda v: v / 127.5::DOUBLE - 1)) AS logit,
           exp(logit - max(logit) OVER (PARTITION BY row_id)) AS odds
    FROM pictures JOIN head_weights ON model = 'faces'),
scored AS (
    SELECT row_id, first(class_no ORDER BY logit DESC, class_no) AS pred,
           first(class_name ORDER BY logit DESC, class_no) AS class_name, 1 / sum(odds) AS confidence
    FROM logits GROUP BY row_id)"""


def _random_int_sql(salt: str, upper_bound: int) -> str:
    return f"(('0x' || md5('42:{salt}:' || row_id)[:15])::BIGINT % {upper_bound})::INT"


INGESTED_FACES = (
    f"{FACES} SELECT row_id, split, class_name, levels AS pixels FROM faces"
)

REJECTED_FACES = (
    f"{FACES} SELECT row_id, reason, n_values FROM checked WHERE reason IS NOT NULL"
)

FACE_FILES = f"""{FACES}
SELECT row_id, split, class_name, dense_rank() OVER (ORDER BY class_name)::INT - 1 AS class_index,
       48 AS height, 48 AS width, levels AS pixels
FROM faces"""

FACE_TENSORS = f"""{FACES},
dealt AS (
    SELECT row_id, [0, 1, 2, 3, 5, 6, 4][emotion + 1] AS label,
           list_transform(levels, lambda v: (v / 127.5::DOUBLE - 1)::FLOAT) AS plane,
           CASE WHEN split = 'test' THEN 'test'
                WHEN row_number() OVER (PARTITION BY split ORDER BY md5('42:split:' || row_id))
                     <= floor(0.8::DOUBLE * count(*) OVER (PARTITION BY split)) THEN 'train'
                ELSE 'valid' END AS part
    FROM faces)
SELECT row_id, part AS split,
       (row_number() OVER (PARTITION BY part ORDER BY md5('42:batch:' || row_id)) - 1) // 64 AS batch_id,
       label, list_concat(plane, plane, plane) AS tensor
FROM dealt"""

CLASS_DISTRIBUTION = f"""{FACES},
cells AS (SELECT split, unnest({_EMOTIONS}) AS class_name FROM (SELECT unnest(['train', 'test']) AS split))
SELECT split, class_name, count(row_id) AS n, max(n) OVER (PARTITION BY split) / nullif(n, 0) AS imbalance
FROM cells LEFT JOIN faces USING (split, class_name) GROUP BY split, class_name"""

CLASS_WEIGHTS = f"""{FACES}
SELECT emotion, count(row_id) AS n, sum(n) OVER () / nullif(7 * n, 0) AS weight
FROM (SELECT range::INT AS emotion FROM range(7)) LEFT JOIN (FROM faces WHERE split = 'train') USING (emotion)
GROUP BY emotion"""

FIRST_FACES = f"""{FACES}
SELECT emotion, row_number() OVER (PARTITION BY emotion ORDER BY row_id)::INT AS pos, row_id, levels AS pixels
FROM pictures WHERE emotion IS NOT NULL QUALIFY pos <= 5"""

RANDOM_FACES = f"""{FACES}
SELECT class_name, row_number() OVER (PARTITION BY class_name ORDER BY md5('42:sample:' || row_id))::INT AS pos,
       row_id, levels AS pixels
FROM faces WHERE split = 'train' QUALIFY pos <= 3"""

FLIPPED_AND_CROPPED_FACES = f"""{FACES},
drawn AS (
    SELECT row_id, levels, split = 'train' AND {_random_int_sql("flip", 2)} = 1 AS flipped,
           if(split = 'train' AND {_random_int_sql("cut", 2)} = 1,
              [48 * {_random_int_sql("hole_y0", 47)} + {_random_int_sql("hole_x0", 47)},
               48 * {_random_int_sql("hole_y1", 47)} + {_random_int_sql("hole_x1", 47)}], []) AS holes,
           flatten(list_transform(holes, lambda h: [h, h + 1, h + 48, h + 49])) AS blackened
    FROM faces)
SELECT row_id, flipped, holes,
       list_transform(range(2304), lambda i:
           if(list_contains(blackened, i), 0, levels[1 + if(flipped, i + 47 - 2 * (i % 48), i)])) AS pixels
FROM drawn"""

FACE_SCORES = f"{SCORED_IMAGES} SELECT row_id, emotion, pred, confidence FROM faces JOIN scored USING (row_id)"
