"""Licence notices against a full comparison with every template, and inheritance against a walk up the path."""

import re
import textwrap

from contractflow.llm import licenses


def test_each_template_is_found_in_a_text_and_plain_text_is_not():
    weights = {w: 3.0 for texts in licenses.TEMPLATES.values() for t in texts for w in licenses._words(t)}
    index = licenses.TemplateIndex(weights)
    for name, texts in licenses.TEMPLATES.items():
        for text in texts:
            assert index.best(f"First line.\n{text}\nLast line.".encode()) == (name, 1.0) or index.best(text.encode())[1] > 0.999
            assert index.best(f"Much is said before. {text} And much more is said after it.".encode())[0] == name
    for text in (b"", b"The license to chill under version control", b"a" * 100_000, b"mit mit"):
        assert index.best(text) is None


def test_inheritance_equals_a_walk_up(spark):
    mit, apache = licenses.TEMPLATES["MIT"][0], licenses.TEMPLATES["Apache-2.0"][0]
    texts = {
        "LICENSE": mit,
        "a/b/LICENSE.txt": apache,
        "a/x.py": "print()",
        "a/b/y.py": None,
        "a/b/c/d/z.py": "",
        "a/b/c/own.py": f"# {mit}\ncode",
        "top.py": "x",
        "ab/LICENSE": "no known terms",
        "ab/q": "text",
        None: "text",
    }
    rows = [(p, t, "x") for p, t in texts.items()] + [("top.py", "x", "x")]
    found = licenses.file_licenses(spark.createDataFrame(rows, "path string, text string, license string")).collect()
    assert len(found) == len(rows)
    own = {p: "MIT" if mit in (t or "") else "Apache-2.0" if apache in (t or "") else None for p, t in texts.items()}
    for row in found:
        expected, above = own[row.path], None
        directory = row.path
        while expected is None and directory:
            directory = re.sub("/?[^/]*$", "", directory)
            named = [p for p in own if p and re.fullmatch(re.escape(directory) + "/?LICENSE[^/]*", p) and own[p]]
            named = [p for p in named if re.sub("/?[^/]*$", "", p) == directory]
            if named:
                expected, above = own[named[0]], directory
        assert (row.license, row.inherited_from) == (expected, above), row


def test_empty_table(spark):
    assert licenses.file_licenses(spark.createDataFrame([], "path string, text string")).count() == 0


def test_notices_across_lines_and_whole_licence_files():
    words = {w for texts in licenses.TEMPLATES.values() for t in texts for w in licenses._words(t)}
    words = words.union(*licenses.full_texts().values())
    index = licenses.TemplateIndex({w: 1.0 if len(w) < 4 else 4.0 for w in words})
    code = "\n".join(f"value_{k} = compute_{k}(value_{k - 1})" for k in range(200))
    mit = " ".join(licenses.full_texts()["MIT"])
    wrapped = "\n".join(f" * {line}" for line in textwrap.wrap(mit, 70))
    assert index.best(f"{code}\n{wrapped}\n{code}".encode())[0] == "MIT"
    for name, text in licenses.full_texts().items():
        file = "Copyright (c) 2020 A. Body. All rights reserved.\n\n" + textwrap.fill(" ".join(text), 60)
        found = index.best(file.encode())
        assert found[0] == name and found[1] > 0.95, (name, found)
    assert index.best(f"{code}\nAll rights\nreserved.".encode())[0] == "Proprietary"
