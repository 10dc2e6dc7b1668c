"""The quality classifier and the secret scan on held-out rows."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from agelens.llm import quality, queries, secret_scan


def test_held_out_grades(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    grades = quality.grades_from_labels(spark.read.parquet(f"{folder}/labels.parquet"))
    fold = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3))
    model = quality.train(docs, grades.filter(fold > 0))
    assert (np.diff(model.thresholds) > 0).all()
    held = quality.score(docs.join(grades.filter(fold == 0), "doc_id"), model).select("grade", "text", quality.good_enough().alias("keep")).toPandas()
    insults = held.text.str.contains("trash|pathetic|idiot|worthless|disgusting|stupid|clown|scum|loser|moron", case=False)
    assert held.keep[held.grade == 2].mean() > 0.97
    assert held.keep[(held.grade < 2) & insults].mean() < 0.15


def test_grades_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0.5), (2, "", None), (3, "some text " * 9, 1.0)], "doc_id long, text string, tail double")
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, None), (3, None, 0), (9, 1, 1)], "doc_id long, quality int, toxic int")
    grades = quality.grades_from_labels(labels)
    assert {r.doc_id: r.grade for r in grades.collect()} == {1: 2, 2: None, 3: None, 9: 1}
    for own in (grades, grades.limit(0)):
        scored = quality.score(docs, quality.train(docs, own)).collect()
        assert len(scored) == 3 and all(0 <= r.tail[1] <= r.tail[0] <= 1 for r in scored)


def _findings(n, seed):
    """Made-up documents: random keys in assignments, and strings that only look like keys."""
    pick = random.Random(seed)
    hexa = lambda k: "".join(pick.choices("0123456789abcdef", k=k))
    mixed = lambda k: "".join(pick.choices("abcdefghijKLMNOPQRSTUVWXYZ0123456789", k=k)) + "7"
    forms = [(lambda: f'token = "{hexa(40)}"', True), (lambda: f"api_key: '{mixed(31)}'", True), (lambda: f'password = "{mixed(23)}"', True),
             (lambda: f"order {pick.randrange(10**15, 10**16)} shipped", False), (lambda: f"commit {hexa(40)} fixes it", False),
             (lambda: f'example token = "{hexa(40)}"', False), (lambda: "the-thing-and-the-other-7", False), (lambda: f"sha256: {hexa(64)}", False)]
    out = []
    for i in range(n):
        make, secret = pick.choice(forms)
        out.append((i, f"Some words before {make()} and after.", "src/main", secret))
    return out


def test_forest_on_reviewed_findings(spark):
    schema = "doc_id long, text string, source string, secret boolean"
    learn, held = (spark.createDataFrame(_findings(400, s), schema) for s in (1, 2))
    found = secret_scan.describe_candidates(learn).join(learn.select("doc_id", F.col("secret").cast("int").alias("is_secret")), "doc_id")
    forest = secret_scan.train(found)
    caught = {r.doc_id for r in secret_scan.find_secrets(held, forest).collect()}
    truth = {r.doc_id for r in held.collect() if r.secret}
    assert len(caught & truth) >= 0.97 * len(truth) and len(caught - truth) <= 0.03 * len(truth)


@pytest.mark.parametrize("arrow", ["true", "false"])
def test_forest_fits_whatever_pandas_holds(spark, arrow):
    """Other jobs of a session may have turned Arrow on, which turns lists into arrays."""
    name = "spark.sql.execution.arrow.pyspark.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, arrow)
    try:
        docs = spark.createDataFrame([(1, f'token = "{"0b96f3a81c" * 4}"', "a"), (2, None, None)], "doc_id long, text string, source string")
        assert [r.doc_id for r in secret_scan.find_secrets(docs, secret_scan.forest_from_documents(docs)).collect()] == [1]
    finally:
        spark.conf.set(name, before)


def test_tokens_in_documents_are_redacted(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    planted = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit('token = "([0-9a-f]{40})"'))).alias("secret"))
    found = queries.leaked_secrets(spark, folder).select("doc_id", "secret")
    assert found.count() > 5 and found.exceptAll(planted).count() == planted.exceptAll(found).count() == 0
    odd = spark.createDataFrame([(1, None, None, 1), (2, "", "x", 2), (3, 'é token = "0b96a8c8d79c4a5085c919698889f59b72ab7bb6" é', None, 3)],
                                "doc_id long, text string, source string, start int")
    forest = secret_scan.forest_from_documents(docs)
    assert [r.text for r in secret_scan.redact_secrets(odd, forest).orderBy("doc_id").collect()] == [None, "", 'é token = "[SECRET]" é']
    assert secret_scan.find_secrets(odd, secret_scan.forest_from_documents(odd.limit(0))).count() == 0


def test_every_form_of_assignment(spark, data_dir):
    # Made-up credentials, each in a form that the corpus around them does not hold.
    key = "0b96a8c8d79c4a5085c919698889f59b72ab7bb6"
    secrets = [(f"export API_KEY={key}", key), (f"GET https://host.example/a?token={key}&page=2", key),
               (f"Authorization: Bearer {key}", key), ('password = "hunter2"', "hunter2"), ("DB_PASSWORD=correcthorse", "correcthorse"),
               ("password: Tr0ub4dor&3 is mine", "Tr0ub4dor&3"), ("dbPassword: 'butterfly'", "butterfly"),
               ('{"client_secret": "kJh7-sTqw_29Zx"}', "kJh7-sTqw_29Zx"), ("api_key: QWxhZGRpbjpvcGVuIHNlc2FtZQ==", "QWxhZGRpbjpvcGVuIHNlc2FtZQ==")]
    harmless = ["The password: keep it safe.", "password = getpass()", "login(password=user_password)", "PASSWORD=${DB_PASSWORD}", "max_token: 4096",
                f"commit {key} fixes the token", "the-api-key-and-the-other-7"]
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).select("doc_id", "text", "source")
    rows = [(-k, text, "web") for k, text in enumerate([*[t for t, _ in secrets], *harmless], 1)]
    odd = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = secret_scan.find_secrets(odd, secret_scan.forest_from_documents(docs.union(odd))).collect()
    assert {r.doc_id: r.secret for r in found} == {-k: secret for k, (_, secret) in enumerate(secrets, 1)} and len(found) == len(secrets)


def test_rare_credentials_are_in_a_bounded_sample(spark):
    # Made-up findings: 5 credentials among 3,000 harmless strings, and one harmless string copied 3,000 times.
    width = len(secret_scan.FEATURES)
    rows = [([float(k)] + [0.0] * (width - 1), 0) for k in [*range(3000), *[7] * 3000]]
    rows += [([float(k)] + [1.0] * (width - 1), 1) for k in range(5)]
    forest = secret_scan.train(spark.createDataFrame(rows, "features array<double>, is_secret int"), sample=60)
    harmless, secret = forest.chance(np.array([[7.0] + [0.0] * (width - 1), [3.0] + [1.0] * (width - 1)]))
    assert harmless < 0.5 < secret
