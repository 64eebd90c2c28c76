"""The URL filter without anything to learn from."""

from __future__ import annotations

from quayside.llm import url_filter


def test_an_empty_labelled_table_gives_a_neutral_model(spark):
    model = url_filter.train(spark.createDataFrame([], "url string, label int"), steps=3)
    assert model.intercept == 0 and not any(model.weights)
    pages = spark.createDataFrame([(1, "http://a.example/x"), (2, None)], "page_id bigint, url string")
    assert {r["score"] for r in url_filter.judge_urls(pages, model, rules=[]).collect()} == {0.5}
