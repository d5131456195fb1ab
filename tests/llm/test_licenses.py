from pathlib import Path

from ledgerlens.llm import licenses
from ledgerlens.llm.licenses import known_licenses, scan_licenses


def scanned(spark, texts, **options):
    docs = spark.createDataFrame([("x", t, i) for i, t in enumerate(texts)], "license string, text string, doc_id long")
    return [(r.license, r.notices) for r in scan_licenses(docs, **options).orderBy("doc_id").collect()]


def test_known_texts_in_other_forms(spark):
    texts = {r.license: r.text for r in known_licenses(spark).where("not is_notice").collect()}
    mit, zlib = texts["MIT"], texts["Zlib"]
    wrapped = "Copyright (c) 2020-2024 Some Body\nAll rights reserved.\n\n" + "\n".join(
        "# " + " ".join(mit.split()[i:i + 9]) for i in range(0, len(mit.split()), 9))
    assert scanned(spark, [mit.upper(), wrapped, zlib.replace("acknowledgment", "acknowledgement"),
                           mit + " One more condition.", mit.replace("free of charge", "")]) == [
        ("MIT", []), ("MIT", []), ("Zlib", []), (None, []), (None, [])]
    assert scanned(spark, texts.values()) == [(name, []) for name in texts]


def test_long_licences_are_known_as_entire_texts(spark):
    folder = Path(licenses.__file__).with_name("license_texts")
    names = ["Apache-2.0", "GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MPL-1.1", "MPL-2.0",
             "CC0-1.0", "Artistic-1.0-Perl", "GFDL-1.2", "GFDL-1.3"]
    texts = {name: (folder / f"{name}.txt").read_text(encoding="utf-8") for name in names}
    assert scanned(spark, texts.values()) == [(name, []) for name in names]
    apache, gpl = texts["Apache-2.0"], texts["GPL-2.0"]
    assert scanned(spark, [apache.split("APPENDIX")[0], apache.replace("[yyyy] [name of copyright owner]", "2020 Some Body"),
                           gpl.replace("51 Franklin Street, Fifth Floor", "59 Temple Place, Suite 330")
                           .replace("02110-1301", "02111-1307"), gpl.replace("warranty", "promise")]) == [
        ("Apache-2.0", []), ("Apache-2.0", []), ("GPL-2.0", []), (None, [])]


def test_notices_and_odd_rows(spark):
    texts = ["Some text.\nReleased under the MIT Licence\n// licensed under CC BY-NC 4.0.", None, "", "...", "\n\n",
             "Licensed under the MIT License.", "word " * 50_000, "We licensed under pressure."]
    assert scanned(spark, [*texts, texts[0]]) == [
        (None, ["CC-BY-NC-4.0", "MIT"]), (None, []), (None, []), (None, []), (None, []), (None, ["MIT"]), (None, []),
        (None, []), (None, ["CC-BY-NC-4.0", "MIT"])]
    own = spark.createDataFrame([("own", False, "Use it."), ("none", False, "")], "license string, is_notice boolean, text string")
    assert scanned(spark, ["use it", "", "--"], known=own) == [("own", []), (None, []), (None, [])]
    assert scanned(spark, []) == []


def test_any_copyright_line_is_passed_over(spark):
    mit = next(r.text for r in known_licenses(spark).where("not is_notice and license = 'MIT'").collect())
    terms = mit[mit.index("Permission is"):]
    # Headings with made-up names.
    headings = ["Copyright Some Company, Inc. and other contributors.", "Copyright Some Body 2020",
                "MIT License\n\nCopyright Some Body", "Copyright holders may do as they please."]
    assert scanned(spark, [f"{heading}\n\n{terms}" for heading in headings]) == [("MIT", [])] * 3 + [(None, [])]
