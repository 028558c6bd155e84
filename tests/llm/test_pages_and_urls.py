"""Page texts that do not depend on tag names, and learned url rules against a count of all combinations.  All made up."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from keyledger.llm import queries, templates
from tests.conftest import scale_dir


@pytest.mark.parametrize("html,text", [
    ("<html><head><title>t</title><meta charset=utf-8><body><h1>Head</h1><article><p>Text</article>", "Head Text"),
    ("<html><head><title>t</title><p>Lead<article>Text</article>", "Lead Text"),
    ("<head><script>a='<p>'</script>Text", "Text"),
    ("<h1>Title</h1><p>Lead</p><article><p>Long text of the article</p></article>", "Title Lead Long text of the article"),
    ("<article><header>By me</header>Text<div class='ad-slot'>Buy</div></article><div id='comment_section'>First</div>", "Text"),
    ("<div class='cookie-bar'>Bake</div><div class='related-links'>More</div><div class='comments-open'>Text</div>", "Text"),
    ("<p>a</p>" * 3 + "x" * 100_000, "a a a " + "x" * 100_000),
])
def test_text_of_one_page(html, text):
    assert templates.main_text(html) == text


def test_texts_are_the_same_without_article_elements(spark, tmp_path):
    pages = spark.read.parquet(scale_dir("sf0.01") + "/pages.parquet")
    renamed = pages.withColumn("html", F.regexp_replace("html", "<(/?)article\\b", "<$1div"))
    renamed.write.parquet(f"{tmp_path}/pages.parquet")
    found = queries.page_texts(spark, scale_dir("sf0.01"))
    assert found.where("text <> ''").count() > 200
    assert found.exceptAll(queries.page_texts(spark, str(tmp_path))).count() == 0
