"""Tests for on-disk file sources, CSV exports and report stores."""

import json
from datetime import date

import pytest
from chopcast.functions.documents import is_json
from tests.support import collect_column, make_files

VALID_PAYLOAD = "[[1, 2, 3, 1, 2]]"


def test_is_json_accepts_only_a_single_complete_value(spark):
    # The malformed documents are synthetic.
    valid = ["[]", " {}\n", "0", '""', "null", '{"a": 1, "a": 2}']
    invalid = [
        "",
        "[1",
        "[1]]",
        "[1] x",
        "1 2",
        "1, 2",
        '1, "2"] ',
        "['a']",
        "NaN",
        "[1,]",
    ]
    files_df = make_files(spark, {text: text for text in valid + invalid})
    assert sorted(
        collect_column(files_df.where(is_json("payload")), "payload", "payload")
    ) == sorted(valid)
