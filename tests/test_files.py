"""Readers of JSON realm exports and LDIF dump files.  All documents and dumps are made up for the tests."""

from __future__ import annotations

import json

import pytest

from tallygate.plans.files import identities_from_files
from tallygate.sources.ldif import ldif_lines_from_files, ldif_scan
from tallygate.sources.realm_files import realm_scan

FIRST = {
    "realm": "reports", "enabled": True, "roles": {"realm": [{"name": "user", "description": "ü"}]},
    "users": [
        {"username": " Ann ", "enabled": True, "email": "a@test.org", "lastName": "Lee Å", "realmRoles": [],
         "credentials": [{"type": "password", "value": "made-up-secret", "temporary": False}]},
        {"username": "bob"},
    ],
    "clients": [{"clientId": "page", "secret": "made-up-secret"}],
}
SECOND = {"clients": [], "users": [{"enabled": False, "username": "cat", "realmRoles": ["user"]}], "realm": "reports"}
PERSON = "dn: uid={0},ou=people\nobjectClass: inetOrgPerson\nuid: {0}\ncn: Name {0}\nsn: long\n er\nuserPassword: made-up-secret\n"


def write(folder, **texts):
    for name, text in texts.items():
        path = folder / f"{name}.json"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(folder)


def test_identities_from_files(spark, tmp_path):
    realms = write(tmp_path / "realms", one=json.dumps(FIRST, indent=4), two="﻿" + json.dumps(SECOND).replace(",", ",\r\n"))
    (tmp_path / "directory" / "deep").mkdir(parents=True)
    (tmp_path / "directory" / "deep" / "people+ 1.ldif").write_text(PERSON.format("bob") + "\n" + PERSON.format("dan"))
    got = identities_from_files(spark, realms, str(tmp_path / "directory"))
    assert "made-up-secret" not in str(got.collect())
    assert sorted(tuple(r) for r in got.collect()) == [
        ("reports", " Ann ", True, True, "a@test.org", None, "Lee Å", [], True, False),
        ("reports", "bob", True, None, None, None, None, None, True, True),
        ("reports", "cat", True, False, None, None, None, ["user"], True, False),
        ("reports", "dan", True, True, None, "Name dan", "longer", None, False, True),
    ]


@pytest.mark.parametrize("text", [
    " \n", "{", '{"realm": "a"', '{"realm": "a"} x', '{"realm": "a"}\n{"realm": "b"}', '{"realm": "a"}}', '{"realm": "a"}]',
    '{"realm": "a", "enabled": "yes"}', '{"users": []}', "null", "[]", "5", '{"realm": "a", "users": [{"username": "x"}',
])
def test_malformed_documents_fail(spark, tmp_path, text):
    paths = write(tmp_path, good='{"realm": "a"}', malformed=text)
    with pytest.raises(Exception, match="(?i)realm document|malformed|json"):
        realm_scan(spark, paths).collect()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_one_large_dump_is_read_by_many_tasks(spark, tmp_path, line_end):
    people = [PERSON.format(f"p{i}") for i in range(400)]
    text = "version: 1\n" + "\n".join(people)
    (tmp_path / "dump.ldif").write_bytes(text.replace("\n", line_end).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    spark.conf.set("spark.sql.files.openCostInBytes", "1k")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 4
        lines = ldif_lines_from_files(spark, str(tmp_path))
        got = {r.line_no: r.line.rstrip("\r") for r in lines.collect()}
        scanned = {(r.record_no, r.pos, r.attr, r.value) for r in ldif_scan(lines).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert [got[i + 1] for i in range(len(got))] == text.split("\n")[:-1]
    want = [("objectclass", "inetOrgPerson"), ("uid", "p{}"), ("cn", "Name p{}"), ("sn", "longer"), ("userpassword", "made-up-secret")]
    assert scanned == {(i + 1, k, a, v.format(i)) for i in range(400) for k, (a, v) in enumerate(want)}
