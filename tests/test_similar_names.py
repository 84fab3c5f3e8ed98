import random

from pyspark.sql.functions import levenshtein

from purser.operators.similar_names import fuzzy_join
from tests.compare import assert_same_rows


def test_fuzzy_join_finds_all_pairs_within_edit_distance_two(frame):
    rng = random.Random(3)

    def mutate(text):
        position = rng.randrange(len(text) + 1)
        insertion = rng.choice(["", "a", "\U0001f6a2"])
        return text[:position] + insertion + text[position + rng.randrange(2) :]

    candidates = [(n % 40, "".join(rng.choices("abcé", k=n % 23))) for n in range(800)]
    queries = [(group, mutate(mutate(text))) for group, text in candidates]
    queries += [(group, mutate(text)) for group, text in queries] + [
        (None, "a"),
        (1, None),
    ]
    left_df = frame(queries, "g int, name string")
    right_df = frame(candidates, "g int, name string")

    pairs_df = left_df.join(right_df.withColumnRenamed("name", "match"), "g").distinct()
    expected_df = pairs_df.withColumn("distance", levenshtein("name", "match")).filter(
        "distance <= 2"
    )
    assert_same_rows(fuzzy_join(left_df, right_df, "name", ["g"]), expected_df)
