"""Sales prospects: entities outside a CRM that resemble those in it."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicsift.session import stored

PENALTY = 0.005  # times the sum of squared feature weights, added to the mean log loss


def prospect_scores(entities: DataFrame, techstacks: DataFrame, mapping: DataFrame, id_column: str) -> DataFrame:
    """(place_id, score) of every entity without an id in ``mapping``.

    The score is the probability, by a logistic regression on population and
    technologies over all entities, that the entity is in the CRM.  If none is,
    every score is 0.
    """
    places = entities.where("place_id IS NOT NULL").groupBy("place_id").agg(F.max("pop_estimate_2022").alias("p"))
    names = techstacks.where("name <> ''").groupBy("place_id").agg(F.collect_set(F.lower("name")).alias("names"))
    known = mapping.where(F.col(id_column).isNotNull()).select("place_id", F.lit(1.0).alias("label")).distinct()
    # The empty name is on every entity. It adds nothing beside the intercept, and keeps the
    # vocabulary from being empty where no technology is known.
    examples = stored(
        places.join(names, "place_id", "left").join(known, "place_id", "left").select(
            "place_id", F.coalesce("label", F.lit(0.0)).alias("label"),
            F.log1p(F.greatest(F.coalesce("p", F.lit(0)), F.lit(0))).alias("population"),
            F.concat(F.array(F.lit("")), F.coalesce("names", F.array().cast("array<string>"))).alias("names"),
        ),
        "prospect-examples",
    )
    others = examples.where("label = 0")
    if examples.where("label = 1").isEmpty():
        return others.select("place_id", F.lit(0.0).alias("score"))
    vocabulary = CountVectorizer(inputCol="names", outputCol="technologies", binary=True, vocabSize=1 << 30).fit(examples)
    assembler = VectorAssembler(inputCols=["population", "technologies"], outputCol="features")
    model = LogisticRegression(regParam=2 * PENALTY, standardization=False, tol=1e-12, maxIter=1000).fit(
        assembler.transform(vocabulary.transform(examples))
    )
    scored = model.transform(assembler.transform(vocabulary.transform(others)))
    return scored.select("place_id", vector_to_array("probability")[1].alias("score"))
