"""Standard license notices, as they stand at the head of files and pages."""

from __future__ import annotations

from shelfwise.llm import licenses

NOTICES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
    "bsd": """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:""",
    "apache-2.0": """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at""",
    "gpl,gpl-3.0": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "gpl,gpl-2.0": """This program is free software; you can redistribute it and/or
modify it under the terms of the GNU General Public License
as published by the Free Software Foundation; either version 2
of the License, or (at your option) any later version.""",
    "gpl,lgpl": """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.""",
    "agpl-3.0,gpl": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU Affero General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "mpl-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa": "Text is available under the Creative Commons Attribution-ShareAlike License; additional terms may apply.",
    "cc-by-nc": "Creative Commons Attribution-NonCommercial 4.0",
    "cc-by-nc-sa": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    "cc-by-nc-nd": "Published under Creative Commons Attribution-NonCommercial-NoDerivs 3.0",
    "cc-by-nd": "Published under Creative Commons Attribution-NoDerivatives 4.0",
    "cc0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    "": "We hereby permit anyone to modify the commons; attribution of the work is up to the creative gnu.",
}


def test_standard_notices_get_their_label(spark):
    rows = [(i, f"Title of a file\n\n{text}\n\nMore text.") for i, text in enumerate(NOTICES.values())]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string"))
    labels = list(NOTICES)
    assert {labels[r["doc_id"]]: r["labels"] for r in found.collect()} == {x: x for x in labels}


def test_base_places_equal_a_plain_count(spark):
    # Made-up texts with phrases at the edges, repeated and broken by other words.
    texts = ["cc by", "CC-BY cc by. all rights, reserved", "xcc by", "cc bye", "general public\nlicense é cc by", "cc cc by by", "", None]
    found = {r["doc_id"]: r for r in licenses.license_notices(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    import re

    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = sorted(
            (at, label) for phrase, label in licenses.PHRASES.items() for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.split())
        r = found[i]
        assert (r["n_words"], r["n_base"]) == (len(words), len(places))
        assert (r["first_word"], r["last_word"]) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert r["base_labels"] == ",".join(sorted({label for _, label in places}))


def test_every_sentence_near_a_template_is_reported(spark):
    # Notices made up for the test: each holds enough of a template's words, whether it names the license or not.
    texts = [
        "Released under the Apache License", "Licensed under the Apache License, Version 1.1", "Licensed under CC BY 4.0",
        "Attribution: Creative Commons", "Licensed under the MIT Licence", "The license is apache, version 2, licensed under it",
        "This work is under the GNU general license, public version 3", "Nothing of the kind", "",
    ]
    found = {r["doc_id"]: r for r in licenses.license_notices(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    import re

    for i, text in enumerate(texts):
        words = set(re.findall("[a-z0-9]+", text.lower()))
        shares = {
            (len(words & set(t.split())) / len(set(t.split())), label)
            for label, notices in licenses.TEMPLATES.items() for t in notices}
        near = {(share, label) for share, label in shares if share >= licenses.CONTAINMENT}
        assert found[i]["similar_labels"] == ",".join(sorted({label for _, label in near})), text
        if not found[i]["n_base"]:
            assert found[i]["score"] == max(near, default=(0.0, ""))[0]
    assert found[4]["labels"] == "mit"
