"""Columns of the input that are named like those an operator adds; all texts are made up for the tests."""

import pytest

from shoplens.llm.byte_shards import shard_by_bytes
from shoplens.llm.decontamination import find_leaks
from shoplens.llm.language_id import fit_language_model, predict_language
from shoplens.llm.line_runs import remove_repeated_runs
from shoplens.llm.ngram_join import first_of_similar, similar_documents
from shoplens.llm.pseudonyms import pseudonymise
from shoplens.llm.quality_rules import score_quality
from shoplens.llm.source_mix import plan_mix
from shoplens.llm.token_counts import count_tokens

PROSE = "the quick brown fox jumps over the lazy dog while seven wise owls watch from an old oak near the quiet river bank"
OPERATORS = {
    "pseudonyms": (lambda d: pseudonymise(d, b"key"), {"n_replaced"}),
    "quality": (score_quality, {"quality"}),
    "language": (lambda d: predict_language(d, fit_language_model(d)), {"lang_pred", "score"}),
    "shards": (lambda d: shard_by_bytes(d, 3), {"size", "shard", "slot"}),
    "similar": (similar_documents, {"n_shingles", "component_id"}),
    "first of similar": (first_of_similar, set()),
    "leaks": (lambda d: find_leaks(d, d.selectExpr("doc_id item_id", "text")), {"leaked_items", "leak_score"}),
    "line runs": (remove_repeated_runs, {"n_removed_lines"}),
    "mix": (plan_mix, {"mix"}),
}
ADDED = sorted(set().union(*(names for _, names in OPERATORS.values()), {"n_tokens", "n_pretokens"}))
#: Names that operators might use within.
OTHERS = ["node", "label", "band", "limits", "ref_lang", "key", "line", "name", "target", "hub"]


@pytest.fixture(scope="module")
def docs(spark):
    names = ADDED + OTHERS
    rows = [(i, text, "en", "web", *["old"] * len(names)) for i, text in enumerate([PROSE, PROSE + " today", None, ""])]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, "
                                       + ", ".join(f"`{n}` string" for n in names)).cache()


def check(docs, result, added):
    assert sorted(result.columns) == sorted(docs.columns)
    for row in result.collect():
        assert all(row[c] == "old" for c in ADDED + OTHERS if c not in added)
        assert all(row[c] != "old" for c in added)


@pytest.mark.parametrize("name", OPERATORS)
def test_added_columns_replace_those_of_the_same_name(docs, name):
    operator, added = OPERATORS[name]
    check(docs, operator(docs), added)


def test_token_counts_replace_columns_of_the_same_name(docs):
    check(docs, count_tokens(docs), {"n_tokens", "n_pretokens"})
