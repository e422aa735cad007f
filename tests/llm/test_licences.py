"""The notices in this module are synthetic test data, including the fictional companies and licences."""

import math
import re
import zlib
from dataclasses import replace
from itertools import pairwise
from pathlib import Path

import pytest

from rimcast.llm import licence_texts
from rimcast.llm.licence_training import (
    FOLDS,
    generate_builtin_examples,
    fit_licence_model,
)
from rimcast.llm.licences import FEATURE_BITS, LicenceModel, scan_licences
from tests.llm.corpus import (
    documents,
    generate_words,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import make_df, collect_sorted_rows

# None of these texts appear in the training set.
HELD_OUT_CASES = {
    "Our toolkit is provided to everyone under the MIT licence.": "MIT",
    "# Permission is hereby granted, free of charge, to any person obtaining\n# a copy of this software and "
    "associated documentation files, to deal\n# in the Software without restriction, including sale": "MIT",
    "// SPDX-License-Identifier: Apache-2.0": "Apache",
    "Use of this code is governed by the Apache License 2.0 that can be found at the top": "Apache",
    "Redistribution and use in source and binary forms are permitted provided that the following "
    "conditions are met:": "BSD",
    "You can share it under the GNU General Public License, version 3 or newer.": "GPL",
    "The library comes under the GNU Lesser General Public License v3.": "LGPL",
    "Server code: GNU Affero General Public License, version 3": "AGPL",
    "These files fall under the Mozilla Public License 1.1.": "MPL",
    "Photo by A. Person, CC BY 4.0": "CC-BY",
    "Text is available under CC BY-SA 4.0; additional terms may apply.": "CC-BY-SA",
    "The data may be reused under CC BY-NC-SA 4.0.": "CC-BY-NC",
    "To the extent possible, rights are waived: CC0 1.0": "public-domain",
    "© 2031 Imaginary Widgets Ltd. ALL RIGHTS RESERVED": "proprietary",
    "Licensed under the Imaginary Widgets Source License, version 1.": "unknown",
    "My fishing license expired, so all my weekends are free.": None,
    "Wir gehen mit dem Hund und mit der Katze.": None,
    "The general said that public rights must be reserved for all.": None,
    "An Apache helicopter flew over the campus of MIT.": None,
}

EDGE_CASES = {
    "// SPDX-License-Identifier: GPL-2.0": ["GPL"],
    "Licensed under GPLv3.": ["GPL"],
    "Photo licensed under CC BY-NC 2.0": ["CC-BY-NC"],
    "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache", "MIT"],
    "The plug-in is offered under the LGPL v2.1 or the Mozilla Public License 2.0.": [
        "LGPL",
        "MPL",
    ],
    "Copyright 2031 Imaginary Widgets. All rights reserved.\nUse is governed by a BSD-style license.": [
        "BSD"
    ],
    "SPDX-License-Identifier: EPL-2.0": ["unknown"],
    "Distributed under the Boost Software License, Version 1.0.": ["unknown"],
    "This project is not licensed under the MIT License.": [],
    "Sadly the drivers were never released under the GPL.": [],
    "The article compares the GNU GPL with other approaches to sharing.": [],
    "Chapter 3 discusses the Apache License 2.0 and the GNU Lesser General Public License.": [],
    **{name: [] for names in licence_texts.LICENCE_NAMES.values() for name in names},
}

# Full licence texts shipped with Debian-based systems. The training set has at most two sentences from each.
SYSTEM_LICENCE_DIR = Path("/usr/share/common-licenses")
FULL_LICENCE_FILES = {
    "Apache": ["Apache-2.0"],
    "BSD": ["BSD"],
    "GPL": ["GPL-1", "GPL-2", "GPL-3"],
    "LGPL": ["LGPL-2", "LGPL-2.1", "LGPL-3"],
    "MPL": ["MPL-1.1", "MPL-2.0"],
    "public-domain": ["CC0-1.0"],
    "unknown": ["GFDL-1.2", "GFDL-1.3"],
}


def predict_licences(spark, model, texts):
    licences_by_id = dict(
        collect_sorted_rows(
            scan_licences(documents(spark, enumerate(texts)), model),
            "doc_id",
            "licences",
        )
    )
    return [licences_by_id[doc_id] for doc_id in range(len(licences_by_id))]


@pytest.fixture(scope="module")
def model(spark):
    return fit_licence_model(spark)


def test_classifies_held_out_notices_without_false_positives(spark, model):
    scanned_df = scan_licences(documents(spark, list(enumerate(HELD_OUT_CASES))), model)
    predictions = {
        text: next(iter(licences), None)
        for text, licences in collect_sorted_rows(scanned_df, "text", "licences")
    }
    assert all(
        predictions[text] in (family, None) for text, family in HELD_OUT_CASES.items()
    )
    assert (
        len(
            false_negatives := [
                text
                for text, family in HELD_OUT_CASES.items()
                if predictions[text] != family
            ]
        )
        <= 1
    ), false_negatives


def test_detects_short_forms_and_dual_licences_but_ignores_negations_and_mentions(
    spark, model
):
    assert (
        dict(zip(EDGE_CASES, predict_licences(spark, model, EDGE_CASES))) == EDGE_CASES
    )


@pytest.mark.skipif(
    not SYSTEM_LICENCE_DIR.exists(),
    reason="this system has no folder of common licences",
)
def test_ignores_licences_cited_in_full_licence_text(spark, model):
    expected = {
        name: [family] for family, names in FULL_LICENCE_FILES.items() for name in names
    }
    texts = [(SYSTEM_LICENCE_DIR / name).read_text() for name in expected]
    assert dict(zip(expected, predict_licences(spark, model, texts))) == expected


def test_probabilities_match_reference_scorer_after_save_and_load(
    spark, model, tmp_path
):
    def compute_expected_probabilities(text):
        normalized = text.lower().replace("licenc", "licens").replace("cc0", "cc zero")
        words = re.findall(
            "[a-z]+|[:©]", re.sub(r"v(ersion|\.)?\s*(?=[0-9])", " ", normalized)
        )
        buckets = {
            zlib.crc32(ngram.encode()) % 2**FEATURE_BITS
            for ngram in [*words, *map(" ".join, pairwise(words))]
        }
        active_weights = [
            row
            for bucket, row in zip(model.buckets, model.weights)
            if bucket in buckets
        ]
        margins = zip(model.families, map(sum, zip(model.intercepts, *active_weights)))
        return {
            family: 1 / (1 + math.exp(-margin))
            for family, margin in margins
            if margin > 0
        }

    model.save(spark, str(tmp_path / "model"))
    loaded_model = LicenceModel.load(spark, str(tmp_path / "model"))
    for text, notices in collect_sorted_rows(
        scan_licences(documents(spark, enumerate(HELD_OUT_CASES)), loaded_model),
        "text",
        "notices",
    ):
        assert {
            notice["family"]: notice["probability"] for notice in notices
        } == pytest.approx(compute_expected_probabilities(text))


def test_calibration_folds_are_grouped_by_source_text(model):
    examples = generate_builtin_examples([("MIT", "A made-up passage.")])
    for phrase in (
        "A made-up passage.",
        "The fonts are covered by",
        "Many companies avoid",
        "She renewed her",
    ):
        assert (
            len({example.fold for example in examples if phrase in example.text}) == 1
        )
    assert {example.fold for example in examples} == set(
        range(FOLDS)
    ) and 0 < model.calibration_error < 0.1


def test_probability_at_decision_threshold_yields_no_notice(spark, model):
    zeros = [0.0] * len(model.families)
    zero_weight_model = replace(
        model, weights=[zeros] * len(model.weights), intercepts=zeros
    )
    assert collect_sorted_rows(
        scan_licences(documents(spark, [(1, "License: MIT")]), zero_weight_model),
        "notices",
    ) == [([],)]


def test_prediction_without_template_match_is_unconfirmed(spark, model):
    docs_df = documents(
        spark,
        [
            (
                1,
                "Permission is hereby granted, free of charge, to any person obtaining a copy.",
            )
        ],
    )
    ((licences, (notice,)),) = collect_sorted_rows(
        scan_licences(docs_df, model), "licences", "notices"
    )
    assert (licences, notice["family"], notice["confirmed"]) == ([], "MIT", False)
    assert 0 < notice["template_share"] < 0.7 and 0 < notice["probability"] <= 1


def test_classifies_every_paragraph_in_long_and_edge_case_texts(spark, model):
    long_text = f"Released under the MIT License.\r\n{generate_prose(33_000, seed=1)}\n\n\nAll rights reserved."
    docs_df = documents(
        spark,
        [(1, long_text), *make_edge_case_rows()],
        extra=("notices", "licences", "a.b"),
    )
    actual = collect_sorted_rows(
        scan_licences(docs_df, model), "doc_id", "licences", "notices", "a.b"
    )
    (_, licences, notices, _), *edge_case_rows = actual
    assert licences == ["MIT", "proprietary"] and [
        notice["paragraph"] for notice in notices
    ] == [0, 1001]
    assert [row[1:] for row in edge_case_rows] == len(make_edge_case_rows()) * [
        ([], [], "a.b")
    ]
    assert scan_licences(documents(spark, []), model).isEmpty()


def test_custom_family_and_examples_preserve_builtin_predictions(spark):
    notice = "Widgets made from these plans may be sold only on rainy days, says the Imaginary Widgets Covenant."
    examples = [
        ("widgets", "See the Imaginary Widgets Covenant."),
        ("none", "Rainy days."),
    ]
    examples += [("none", " ".join(generate_words(40, seed))) for seed in range(2000)]
    labelled_df = make_df(
        spark,
        {"family": "string", "text": "string"},
        [*examples, (None, "x"), ("y", None)],
    )
    model = fit_licence_model(spark, labelled_df, {"widgets": [notice]})
    texts = {
        family: f"Released under the {names[0]}."
        for family, names in licence_texts.LICENCE_NAMES.items()
    }
    texts |= {
        "proprietary": "All rights reserved.",
        "widgets": notice.replace("these", "our").upper(),
    }
    assert predict_licences(spark, model, texts.values()) == [
        [family] for family in texts
    ]
