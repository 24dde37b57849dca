"""Small documents for tests. All texts, numbers and addresses are made up."""

import random

ODD = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "The cat sat on the mat and looked at the moon"),
    (5, "THE CAT SAT ON THE MAT AND LOOKED AT THE MOON"),
    (5, "THE CAT SAT ON THE MAT AND LOOKED AT THE MOON"),
    (None, "A row without an id"),
    (6, "word " * 40_000),
    (7, "x" * 120_000),
    (8, "Émile a mangé 3 pommes à 12:30 🙂"),
]


def documents(spark, rows=ODD):
    """Documents with further columns whose names jobs use themselves."""
    full = [(i, t, "en", None, 7, "mine", 0.5, 1) for i, t in rows]
    return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long, digest string, score double, part int")


def sentences(seed, n, words="alpha beta gamma delta epsilon zeta eta theta iota kappa".split()):
    rnd = random.Random(seed)
    return [" ".join(rnd.choice(words) for _ in range(rnd.randint(5, 40))) for _ in range(n)]
