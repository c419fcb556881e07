"""What each stage of the corpus pipeline removes, and that it leaves everything else alone."""

import random

import corpus_pipeline
import pytest

EXTRA = "score string, accepted int, features double, mark long"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up documents: clean ones, junk (1000-1039), a shared passage (50, 51), a near copy (1100 of 60) and a benchmark leak (1200)."""
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(3000)]
    line = lambda n: " ".join(rng.choices(vocabulary, k=n)) + "."
    texts = {i: "\n".join(line(30) for _ in range(4)) for i in range(200)}
    passage, item = "\n".join(line(20) for _ in range(3)), line(40)
    texts |= {i: f"{line(60)}\n{passage}\n{line(30)}" for i in (50, 51)}
    texts |= {1000 + i: " ".join(w + "$$$" for w in rng.choices(vocabulary, k=80)) for i in range(40)}
    texts |= {1100: texts[60].upper(), 1200: f"{line(50)} {item} {line(50)}"}
    rows = [(i, t, "en", f"s{i % 3}", len(t), f"own {i}", i, None, i * 7) for i, t in texts.items()]
    folder = tmp_path_factory.mktemp("tables")
    save = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    save(rows, f"doc_id long, text string, lang string, source string, n_chars long, {EXTRA}", "documents")
    save([(i, int(i < 1000)) for i in texts if i < 1030], "doc_id long, quality int", "labels")
    save([(1, item)], "item_id long, text string", "benchmark")
    return str(folder)


def test_stages_remove_what_they_should_and_keep_other_columns(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    rows = {r["doc_id"]: r for r in docs.collect()}
    want = {
        "quality classifier": set(rows) - set(range(1000, 1040)), "line dedup": set(rows),
        "SimHash near-dedup": set(rows) - {1100}, "benchmark decontamination": set(rows) - {1200},
    }
    assert [name for name, _ in corpus_pipeline.STAGES][:4] == list(want)
    for name, stage in corpus_pipeline.STAGES[:4]:
        found = stage(spark, docs, tables)
        assert found.columns == docs.columns, name
        found = found.collect()
        assert {r["doc_id"] for r in found} == want[name] and len(found) == len(want[name]), name
        changed = {r["doc_id"] for r in found if r["text"] != rows[r["doc_id"]]["text"]}
        assert changed == ({51} if name == "line dedup" else set()), name
        assert all(r[5:] == rows[r["doc_id"]][5:] and r["n_chars"] == len(r["text"]) for r in found), name


def test_pipeline_mixes_what_the_stages_keep(spark, tables):
    found = " ".join(r["text"] for r in corpus_pipeline.run(spark, tables).collect())
    assert "$$$" not in found and len(found.split()) > 10_000


def test_empty_tables_pass_every_stage(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    assert [stage(spark, docs, tables).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5
