"""Trained models on held-out rows, exact search, and the pipeline."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import secret_findings, toxicity
from tessera.llm.top_matches import top_matches, whole_numbers


def _prose(rng, n):
    return " ".join(rng.choice(["stone", "river", "walks", "green", "under", "seven", "the", "and", "of"]) for _ in range(n))


def test_toxicity_on_held_out_texts(spark, odd_docs, no_docs):
    rng = random.Random(5)
    # Made-up insults stand for toxic words.
    rows = [(_prose(rng, rng.randint(5, 200)), k % 3 == 0) for k in range(900)]
    rows = [(f"{text} {rng.choice(['snorkbrain', 'wumpface'])} {_prose(rng, 20)}" if bad else text, int(bad)) for text, bad in rows]
    model = toxicity.train(pa.array([x for x, _ in rows[:700]]), np.array([y for _, y in rows[:700]], np.float32))
    held_out = spark.createDataFrame([(k, x, y) for k, (x, y) in enumerate(rows[700:])], "doc_id bigint, text string, toxic int")
    scored = toxicity.toxicity_scores(spark, held_out, model).join(held_out, "doc_id")
    assert scored.where("predicted = toxic").count() >= 190
    odd = toxicity.toxicity_scores(spark, odd_docs, model).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in odd)
    assert toxicity.toxicity_scores(spark, no_docs, model).count() == 0


def test_secrets(spark, odd_docs, no_docs):
    rng = random.Random(9)
    key = lambda: "".join(rng.choices("0123456789abcdefABCDEFxyzXYZ", k=36))
    # Made-up credentials, and strings that look like them.
    texts = [f'{_prose(rng, 20)} token = "{key()}" {_prose(rng, 5)}' if k % 2 else
             f"{_prose(rng, 20)} {rng.randrange(10**15, 10**16)} mail{k}@post.example.com /usr/lib/v{k}/SomeLongName {_prose(rng, 5)}"
             for k in range(400)]
    docs = spark.createDataFrame([(k, x) for k, x in enumerate(texts)], "doc_id bigint, text string")
    findings = secret_findings.secret_candidates(docs.where("doc_id < 300")).withColumn("label", secret_findings.assigned_to_secret_name())
    forest = secret_findings.train_from_findings(docs, findings)
    found = secret_findings.secret_findings(spark, docs.where("doc_id >= 300"), forest).collect()
    assert {r.doc_id for r in found} == set(range(301, 400, 2)) and all(f'"{r.secret}"' in texts[r.doc_id] for r in found)
    assert secret_findings.secret_findings(spark, odd_docs, forest).count() >= 0
    assert secret_findings.secret_findings(spark, no_docs, forest).count() == 0


def test_secrets_of_every_form(spark):
    rng = random.Random(10)
    signs = "0123456789abcdefghijkmnopqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ"
    key = lambda n=36: "".join(rng.choices(signs, k=n))
    # Made-up credentials of each form, and harmless values in the same places.
    secret = [lambda: ("password = '{}'", key()), lambda: ("export API_KEY={}", key()), lambda: ("Authorization: Bearer {}", key()),
              lambda: ("sent {} along", f"eyJ{key(17)}.eyJ{key(30)}.{key(40)}"), lambda: ('secret_key: "{}"', f"{key(12)}/{key(9)}+{key(16)}/w=="),
              lambda: ("see {}", f"postgres://app:{key(14)}@db.example.com/main")]
    clean = [lambda: ("token_url={}", f"https://login.example.com/{key(5)}"), lambda: ("password_file = '{}'", f"/etc/keys/v{rng.randrange(99)}/main.txt"),
             lambda: ("auth: {}", f"mail{rng.randrange(999)}@post.example.com"), lambda: ("build={}", key())]
    forms = [*secret, *clean]
    rows = [(k, *forms[k % 10]()) for k in range(600)]
    docs = spark.createDataFrame([(k, f"{_prose(rng, 9)} {place.format(x)} {_prose(rng, 5)}") for k, place, x in rows], "doc_id bigint, text string")
    labelled = secret_findings.secret_candidates(docs).withColumn("label", secret_findings.assigned_to_secret_name())
    want = {(k, x) for k, _, x in rows if k % 10 < len(secret)}
    assert {(r.doc_id, bytes(r.value).decode()) for r in labelled.where("label = 1").collect()} == want
    forest = secret_findings.train_from_findings(docs, labelled.where("doc_id < 500"))
    found = secret_findings.secret_findings(spark, docs.where("doc_id >= 500"), forest).collect()
    assert {(r.doc_id, r.secret) for r in found} == {x for x in want if x[0] >= 500}


# Made-up findings whose place misleads, labelled by hand: 1 for a credential, 0 for an ordinary value.
MISLEADING = [
    ('export DEPLOY_VALUE="{}"', "q7Rk2vXz9LmPw4TbN8sYc3JhF6dG", 1), ("license: '{}'", "Zx81kQpL0vRt5WnB7mYs2HcJ9fDg", 1),
    ('signing = "{}"', "h3Kd9sLqP2xVb7NwR5tYmZ8cJ4fG", 1), ("webhook_salt='{}'", "mB4xT9qLz7RvK2sWp8NcY5hJd3Fg", 1),
    ('session: "{}"', "vN6wP3kRx8TzL5qYb2MsH9cJf7Dg", 1), ("cookie = '{}'", "T5yLq8xKz2VnR7wPb4MsC9hJd6Fg", 1),
    ('token = "{}"', "thewordandthestone", 0), ("password = '{}'", "underTheGreenRiver", 0), ('secret: "{}"', "walks-under-seven-stones", 0),
    ("api_key = '{}'", "riverAndStoneWalks", 0), ('auth_token = "{}"', "sevenGreenStones1", 0), ("bearer: '{}'", "theRiverWalksUnder", 0)]


def test_the_forest_sees_more_than_the_rule_that_labels(spark):
    rng = random.Random(16)
    key = lambda: "".join(rng.choices("0123456789abcdefghijkmnopqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ", k=rng.randint(24, 40)))
    # Made-up credentials, and ordinary values of several kinds.
    forms = [lambda: f'token = "{key()}"', lambda: f"password: '{key()}'", lambda: f"call {rng.randrange(10**13, 10**15)}",
             lambda: f"see /usr/lib/{rng.choice(['Green', 'Stone', 'River'])}And{rng.choice(['Walks', 'Under', 'Seven'])}/v{rng.randrange(99)}",
             lambda: f'title = "{rng.choice(["the", "under"])}{rng.choice(["Green", "Seven"])}{rng.choice(["Stones", "Rivers"])}{rng.randrange(9)}"',
             lambda: f"write to stone.river{rng.randrange(999)}@post.example.com"]
    docs = spark.createDataFrame([(k, f"{_prose(rng, 40)} {forms[k % 6]()} {_prose(rng, 5)}") for k in range(900)], "doc_id bigint, text string")
    label = secret_findings.assigned_to_secret_name()
    forest = secret_findings.train_from_findings(docs, secret_findings.secret_candidates(docs).withColumn("label", label))
    test = spark.createDataFrame([(k, f"{_prose(rng, 9)} {place.format(x)} {_prose(rng, 5)}") for k, (place, x, _) in enumerate(MISLEADING)],
                                 "doc_id bigint, text string")
    by_rule = {r.doc_id for r in secret_findings.secret_candidates(test).where(label == 1).collect()}
    by_forest = {r.doc_id for r in secret_findings.secret_findings(spark, test, forest).collect()}
    right = lambda found: sum((k in found) == bool(x[2]) for k, x in enumerate(MISLEADING))
    assert right(by_forest) >= right(by_rule) + 6


def test_top_matches(spark):
    rng = np.random.default_rng(2)
    vectors = [(k, rng.normal(size=6).round(1).tolist()) for k in range(900)] + [(900, [0.5] * 3), (901, [0.25] * 3)]
    odd = [(902, None), (903, [None] * 6), (904, [float("nan")] * 6), (905, [float("inf")] * 6), (906, [])]
    df = spark.createDataFrame([(*x, 1) for x in vectors + odd], "vec_id bigint, embedding array<float>, segment int")
    df = df.withColumn("vector", whole_numbers(F.col("embedding")))
    got = [tuple(r) for r in top_matches(df, df.where("vec_id % 50 = 0")).collect()]
    whole = {k: np.floor(256 * np.array(x, np.float32).astype(float)).astype(int) for k, x in vectors}
    want = []
    for query in range(0, 901, 50):
        scores = sorted((-int(whole[query] @ x), k) for k, x in whole.items() if k != query and len(x) == len(whole[query]))
        want += [(query, rank + 1, k, -score) for rank, (score, k) in enumerate(scores[:5])]
    assert sorted(got) == want


def test_pipeline_filters_documents_without_an_id(spark, data_root):
    rng, folder = random.Random(6), f"{data_root}/sf0.001"
    text = lambda: " ".join(f"w{rng.randrange(9999)}" for _ in range(60))
    leak = max((r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()), key=len)
    named, lone, other = text(), text(), text()
    rows = [(1, named), (None, named + " more"), (None, lone), (None, lone), (None, other), (None, ""), (None, ""), (None, None), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = [tuple(r) for r in corpus_pipeline.keep_one_copy(spark, docs, folder).collect()]
    assert sorted(left, key=str) == sorted([(1, named), (None, lone), (None, other), *rows[5:]], key=str)
    docs = spark.createDataFrame([(None, f"{other} {leak}"), (None, other), (None, None), (3, leak), (4, lone)], "doc_id bigint, text string")
    left = {tuple(r) for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, folder).collect()}
    assert left == {(None, other), (None, None), (4, lone)}


def test_pipeline_stages(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert [name for name, _ in corpus_pipeline.STAGES][0] == "toxicity"
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns and 0.7 * docs.count() <= left.count() <= docs.count()
    final = corpus_pipeline.run(spark, folder)
    assert final.count() > 0.6 * docs.count() and "n_tokens" in final.columns
