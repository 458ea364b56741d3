from adlake.llm.licences import full_texts, scan_licences

SCHEMA = "path string, text string, licence string, folder int"


def test_own_and_inherited_licences(spark):
    prose = "Some prose about the weather.\nMore of it, under the sun.\n"
    files = [
        ("a/LICENSE", "Released under the MIT License.", "x", 1),
        ("a/b/c/one.py", prose, "x", 1),
        ("a/b/COPYING.txt", prose + "Licensed under the Apache License, Version 2.0.", "x", 1),
        ("a/b/two.py", prose + "# This work is licensed under the GNU General Public License, version 3\n", None, None),
        ("ab/three.py", prose, "x", 1),
        ("a/four.py", None, "x", 1),
        ("a/four.py", None, "x", 1),
        (None, "licensed under CC BY-NC 4.0", "x", 1),
        (None, "", "x", 1),
        ("top.py", prose * 5000, "x", 1),
    ]
    rows = scan_licences(spark.createDataFrame(files, SCHEMA)).collect()
    got = sorted((r.row.path or "", r.row.text is None, r.licence or "", r.inherited_from) for r in rows)
    assert got == sorted([
        ("a/LICENSE", False, "MIT", None),
        ("a/b/c/one.py", False, "Apache-2.0", "a/b"),
        ("a/b/COPYING.txt", False, "Apache-2.0", None),
        ("a/b/two.py", False, "GPL-3.0", None),
        ("ab/three.py", False, "", None),
        ("a/four.py", True, "MIT", "a"),
        ("a/four.py", True, "MIT", "a"),
        ("", False, "CC-BY-NC-4.0", None),
        ("", False, "", None),
        ("top.py", False, "", None),
    ], key=lambda r: r)
    assert all(r.cosine is None or r.cosine >= 0.7 for r in rows)


def test_top_folder_and_empty_table(spark):
    files = [("LICENSE", "Released under the MIT License.", "", 0), ("x/y/z.py", "code", "", 0)]
    rows = scan_licences(spark.createDataFrame(files, SCHEMA)).collect()
    assert {(r.row.path, r.licence, r.inherited_from) for r in rows} == {("LICENSE", "MIT", None), ("x/y/z.py", "MIT", "")}
    assert scan_licences(spark.createDataFrame([], SCHEMA)).count() == 0


def test_notice_with_common_words_is_found_in_any_number_of_files(spark):
    """"Copyright" and the year are in a fifth of the files, so they hardly count, however many files there are."""
    notice = "Copyright 2024. Licensed under the Apache License, Version 2.0."
    other = dict(enumerate(["licensed", "apache", "license", "version"], 1)) | {6: "2.0"}
    text = lambda i: "Copyright 2024 by the authors" if i % 5 == 0 else f"{other.get(i % 100, 'more')} word{i} under the sun"
    for n in (200, 20_000):
        files = [(f"{i}/a.py", text(i), "", 0) for i in range(n)]
        rows = scan_licences(spark.createDataFrame([*files, ("x/b.py", notice, "", 0)], SCHEMA)).filter("licence is not null").collect()
        assert [(r.row.path, r.licence) for r in rows] == [("x/b.py", "Apache-2.0")]


def test_full_texts_headers_and_tags(spark):
    """Licence files are recognised by their text, without a heading too, and pass the licence down."""
    texts = dict(full_texts())
    files = [(f"{name}/{folder}", text, "", 0) for name, body in texts.items() for folder, text in (("LICENSE", body), ("src/a.py", "code"))]
    mit = texts["MIT"].replace("MIT License", "").replace("<year> <copyright holders>", "2021 The Authors")
    header = "/*\n * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n" \
        " * the Free Software Foundation, either version 3 of the License, or\n * (at your option) any later version.\n *\n * More text.\n */\ncode"
    files += [("m/COPYING", mit, "", 0), ("m/x/b.py", "code", "", 0), ("h/c.c", header, "", 0), ("t/d.c", "/* SPDX-License-Identifier: MIT */", "", 0)]
    files += [("t/e.c", "// SPDX-License-Identifier: Zlib OR Apache-2.0\ncode", "", 0)]
    files += [(f"o/{i}.txt", f"word{i} of the text and any other", "", 0) for i in range(300)]
    got = {r.row.path: r.licence for r in scan_licences(spark.createDataFrame(files, SCHEMA)).filter("licence is not null").collect()}
    want = {f"{name}/{f}": name for name in texts for f in ("LICENSE", "src/a.py")}
    assert got == want | {"m/COPYING": "MIT", "m/x/b.py": "MIT", "h/c.c": "GPL-3.0", "t/d.c": "MIT", "t/e.c": "Zlib OR Apache-2.0"}
