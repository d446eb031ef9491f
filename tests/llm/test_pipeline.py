"""The whole way from raw documents to packed sequences, stage by stage."""

import os

import corpus_pipeline
from tickerlake.llm import queries, quality, secrets, simhash
from tickerlake.session import materialize


def test_every_stage_works_on_what_the_one_before_kept(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = queries.table(spark, folder, "documents")
    columns, kept = docs.columns, [docs]
    for _, stage in corpus_pipeline.STAGES:
        kept.append(materialize(stage(spark, kept[-1], folder)))
    assert all(step.columns == columns for step in kept[1:-1])
    ids = [{r.doc_id for r in step.select("doc_id").distinct().collect()} for step in kept]
    assert ids[0] > ids[1] >= ids[2] > ids[3] == ids[4] == ids[5]
    assert ids[1] == {r.doc_id for r in quality.quality_report(docs).where("kept").collect()}
    groups = simhash.near_duplicates(kept[2]).select("component_id").distinct()
    assert ids[3] == {r.component_id for r in groups.collect()}
    held = {r.doc_id for r in secrets.secret_report(kept[3]).where("spans <> ''").collect()}
    before, after = ({r.doc_id: r.text for r in step.collect()} for step in kept[3:5])
    assert held and held == {i for i in ids[4] if before[i] != after[i]}
    assert all("[secret]" in after[i] for i in held)
    pieces = kept[5].select("doc_id", "start", "length", "doc_tokens").collect()
    for doc_id in ids[5]:
        own = sorted((p.start, p.length, p.doc_tokens) for p in pieces if p.doc_id == doc_id)
        assert [start for start, *_ in own] == [sum(n for _, n, _ in own[:i]) for i in range(len(own))]
        assert sum(n for _, n, _ in own) == own[0][2]
