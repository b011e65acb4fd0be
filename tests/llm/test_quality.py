"""A language's reference does not depend on how often a text is copied."""

from __future__ import annotations

import random

from tickspark.llm import quality


def test_copies_leave_other_verdicts_alone(spark):
    rng = random.Random(6)
    words = [*quality.COMMON_WORDS["es"], "casa", "tiempo", "ciudad", "trabajo"]
    docs = [(k, " ".join(rng.choice(words) for _ in range(80)), "es") for k in range(40)]
    copies = [(100 + k, " ".join(["tiempo", "Ciudad,", *map(str, range(30))]), "es") for k in range(200)]

    def distances(rows):
        found = quality.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, lang string")).where("doc_id < 100").collect()
        return {x["doc_id"]: (x["kept"], round(x["word_distance"], 9), round(x["character_distance"], 9)) for x in found}

    assert distances([*docs, copies[0]]) == distances([*docs, *copies])
