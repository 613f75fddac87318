"""The fixity audit on made-up archives, some of them damaged on purpose."""

import hashlib

from footfall.llm import fixity

SCHEMA = "file string, offset long, record binary, note string"


def archive(files=3, records=400):
    rows = []
    for file in range(files):
        offset = 0
        for i in range(records):
            body = f"record {i} of {file} ".encode() * (1 + i % 40)
            rows.append((f"f{file}", offset, body, "x"))
            offset += len(body)
    return rows


def problems(spark, ours, theirs):
    a, b = (spark.createDataFrame(rows, SCHEMA) for rows in (ours, theirs))
    return {(r.file, r.offset, r.problem): (r.length, r.expected, r.found) for r in fixity.audit(a, b).collect()}


def test_only_damaged_records_are_reported(spark):
    ours = archive()
    theirs = list(ours)
    theirs[7] = (*ours[7][:2], b"damaged", "x")
    theirs[900] = (*ours[900][:2], None, "x")
    lost = theirs.pop(450)
    theirs.append(("f9", 5, b"new", None))
    theirs.append(ours[20])  # a repeated row is one record
    got = problems(spark, ours, theirs)
    assert set(got) == {(*ours[7][:2], "changed"), (*ours[900][:2], "changed"), (*lost[:2], "missing"), ("f9", 5, "unexpected")}
    assert got[*ours[7][:2], "changed"][1:] == tuple(hashlib.sha256(x).hexdigest() for x in (ours[7][2], b"damaged"))


def test_equal_empty_and_nameless_archives(spark):
    ours = archive(1, 50)
    assert problems(spark, ours, ours[::-1]) == {} and problems(spark, [], []) == {}
    assert len(problems(spark, ours, [])) == 50
    assert set(problems(spark, [*ours, (None, None, b"x", None)], ours)) == {("", -1, "missing")}
