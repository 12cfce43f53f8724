"""Tests that licence detection ignores formatting changes but not wording changes."""

import textwrap

from pyspark.sql import functions as F

from sluicebox.llm.licences.known import RIGHTS_RESERVED, iter_known_licences
from sluicebox.llm.licences.scan import (
    build_default_catalogue,
    canonical_digest,
    scan_licences,
)
from sluicebox.llm.queries import licence_digests
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.samples import with_conflicting_columns

MIT, BSD = (
    next(text for licence, text in iter_known_licences() if licence == name)
    for name in ("MIT", "BSD-3-Clause")
)

LICENCE_NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": RIGHTS_RESERVED,
}


def test_full_licence_texts_match_regardless_of_formatting(texts):
    # The copyright holders are fictional.
    cases = [
        (
            "MIT",
            f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2019-2024 A. Nobody\r\n{MIT}",
        ),
        (
            "MIT",
            textwrap.indent(f"© Example Ltd\n{textwrap.fill(MIT.upper(), 30)}", " * "),
        ),
        (
            "MIT",
            MIT.replace("sublicense", "sub-licence")
            .replace(" and ", " & ")
            .replace("above ", "above\n"),
        ),
        (
            "BSD-3-Clause",
            "(C) 2001 Somebody. All rights reserved.\n"
            + BSD.replace("holder", "owner"),
        ),
        (
            "BSD-3-Clause",
            BSD.replace("1.", "*").replace("2.", "(b)").replace("3.", "-"),
        ),
        (None, MIT.replace("and/or sell", "but not sell")),
        (None, MIT + " The Software shall be used for Good."),
        (None, MIT[:-40]),
    ]
    result_df = scan_licences(
        texts((doc_id, text) for doc_id, (_, text) in enumerate(cases))
    )
    assert [
        licence
        for _, licence in collect_sorted_rows(result_df.select("doc_id", "licence"))
    ] == [name for name, _ in cases]


def test_detects_single_line_notices_in_corpus(spark, corpus, corpus_dir):
    result_df = licence_digests(spark, corpus_dir)
    lines_by_doc = {row["doc_id"]: (row["text"] or "").split("\n") for row in corpus}
    expected = {
        doc_id: sorted(
            {LICENCE_NOTICES[line] for line in lines if line in LICENCE_NOTICES}
        )
        for doc_id, lines in lines_by_doc.items()
    }
    assert {
        row.doc_id: row.licences for row in result_df.collect()
    } == expected and any(expected.values())
    assert "BroadcastHashJoin" in get_physical_plan(
        result_df
    ) and "Python" not in get_physical_plan(result_df)


def test_built_in_licences_have_unique_digests(spark):
    counts_df = (
        build_default_catalogue(spark)
        .groupBy(canonical_digest("text"))
        .agg(F.count_distinct("licence").alias("names"))
    )
    assert counts_df.filter("names > 1").isEmpty()


def test_custom_catalogue_with_edge_case_rows(table, texts):
    catalogue_df = table(
        "licence STRING, text STRING",
        [("B", "use freely"), ("A", "Use freely!"), ("Void", None)],
    )
    rows = [
        (1, "USE\nFREELY"),
        (1, "USE\nFREELY"),
        (None, "Intro\n \nuse\nfreely\n\nEnd"),
        (2, None),
        (3, "..."),
    ]
    result_df = scan_licences(with_conflicting_columns(texts(rows)), catalogue_df).drop(
        "digest"
    )
    assert collect_sorted_rows(result_df) == [
        (None, None, ["A"]),
        (1, "A", ["A"]),
        (2, None, []),
        (3, None, []),
    ]
