import base64
import random
import subprocess
import sys
import tempfile
from importlib.resources import files

from pyspark import cloudpickle

from matchlake.llm import license_scan
from matchlake.llm.license_scan import FRAMES, NAMES, Scanner, license_texts, scan_licenses, word_differences


def test_every_notice_is_told_from_its_neighbours():
    scanner = Scanner(license_texts())
    for license, names in NAMES.items():
        for name in names:
            for frame in FRAMES:
                found = scanner.scan("First line.\n" + frame.format(name) + "\nLast line.")
                assert [x[0] for x in found] == [license], (frame, name)
                assert found[0][1] == 12 and found[0][4] == []


def test_wording_decides():
    scanner = Scanner(license_texts())
    assert scanner.scan("He holds a driving licence and a fishing license.") == []
    assert scanner.scan("Licensed under the Apache License, Version 1.1.") == []
    found = scanner.scan("Copyright 2020 Jo Doe, released under the MIT License.")
    assert [(x[0], x[4]) for x in found] == [("MIT", ["copyright", "2020", "jo", "doe"])]


def test_licence_texts_count_without_their_titles():
    scanner = Scanner(license_texts())
    texts = [f for f in files("matchlake.llm").joinpath("licenses").iterdir() if f.name.endswith(".txt")]
    assert len(texts) == 12
    for f in texts:
        lines = f.read_text("utf-8").replace("COPYRIGHT HOLDERS", "people of Example Ltd").splitlines()
        body = "\n".join(" * " + line for line in lines[3:])
        found = scanner.scan(f"/*\n{body}\n */\nint main;\n{body}")
        assert [x[0] for x in found] == [f.name.removesuffix(".txt")] * 2, f.name
        assert len(found[0][4]) < 12
    assert scanner.scan("The software is provided as is, without warranty of any kind, express or implied.") == []


def test_notices_over_several_lines():
    scanner = Scanner(license_texts())
    named = lambda text: [x[0] for x in scanner.scan(text)]
    header = """# This program is free software; you can redistribute it and/or
# modify it under the terms of the GNU {}General Public License
# as published by the Free Software Foundation; either version {}
# of the License, or (at your option) any later version."""
    assert named(header.format("", "2")) == ["GPL-2.0"] and named(header.format("", "3")) == ["GPL-3.0"]
    assert named(header.format("Lesser ", "2.1")) == ["LGPL-2.1"] and named(header.format("Affero ", "3")) == ["AGPL-3.0"]
    assert named(header.format("", "4")) == []
    assert named("// SPDX-License-Identifier: MIT") == ["MIT"]
    assert sorted(named("SPDX-License-Identifier: Apache-2.0 OR MIT")) == ["Apache-2.0", "MIT"]
    assert named("Licensed under the Apache\n# License, Version 2.0") == ["Apache-2.0"]
    assert named("Eine License mit Auflagen.") == named("Apache 2.0 serves pages.") == []


def test_word_differences():
    assert word_differences("a b c d e".split(), "x a b y d e z".split()) == (1, ["x", "y", "z"])
    assert word_differences(["a"], ["b", "c"]) == (1, ["b", "c"])


def test_tables(spark):
    rng = random.Random(7)
    filler = lambda: " ".join(rng.choice(["once", "upon", "a", "time"]) for _ in range(50))
    rows = [(1, None), (2, ""), (3, filler()), (4, filler() + "\nReleased under the MIT License.\n" + filler()),
            (5, "x" * 300_000 + "\nLicensed under CC BY-NC 4.0."), (5, "İ\nLicensed under GPLv3.\nlicensed under GPLv3.")]
    df = spark.createDataFrame([(*r, "q") for r in rows], "doc_id long, text string, notices string")
    assert [r.licenses for r in scan_licenses(df).collect()] == [[], [], [], ["MIT"], ["CC-BY-NC-4.0"], ["GPL-3.0"]]
    assert scan_licenses(df.limit(0)).count() == 0


def test_workers_need_no_package():
    """The scan, as it is sent to a worker, runs where this package can't be imported."""
    sent = base64.b64encode(cloudpickle.dumps(license_scan._scan())).decode()
    code = ("import base64, pickle, sys; import pyarrow as pa; sys.modules['matchlake'] = None\n"
            f"found = pickle.loads(base64.b64decode('{sent}'))(pa.array(['Released under the MIT License.']))\n"
            "print(found[0][0]['license'])")
    script = tempfile.NamedTemporaryFile("w", suffix=".py", prefix="run-")
    with script:
        script.write(code)
        script.flush()
        ran = subprocess.run([sys.executable, script.name], capture_output=True, text=True, cwd="/")
    assert ran.stdout.strip() == "MIT", ran.stderr
