"""Directory and two-store queries on a small directory and realm, with their rows written out.

All names, passwords and entries are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tallygate.operators.access import credential_inventory
from tallygate.operators.directory import Directory, group_roles
from tallygate.operators.identity import latest_accounts
from tallygate.plans import tables
from tallygate.sources.tables import Tables, declared_schema

DUMP = """version: 1
# people and groups
dn: ou=People, dc=test
objectClass: organizationalUnit
ou: People

dn: uid=ann,ou=People,dc=test
objectclass: InetOrgPerson
uid: ann
cn:: QW5uIMOF
sn: Lee
mail: ann@
 test.org
userPassword: same-secret

dn: UID=bob , OU=People,dc=test
objectClass: inetOrgPerson
uid: bob.b
cn: Bob
sn:< file:///etc/passwd
userPassword: other-secret

dn: uid=old,ou=People,dc=test
changetype: delete

dn: cn=user,dc=test
objectClass: groupOfNames
cn: user
member: uid=ANN, ou=people,dc=test
member: uid=ann,ou=People,dc=test
member: uid=bob.b,ou=People,dc=test
member: cn=crew,dc=test

dn: cn=crew,dc=test
objectClass: groupOfNames
cn: staff
cn: crew

dn: uid=ann,ou=People,dc=test
objectClass: inetOrgPerson
uid: ann
cn: Ann Second
sn: Lee
userPassword: same-secret
"""
EXPORTED = dt.datetime(2024, 3, 1, 2, 30)
USERS = [
    ("1", "reports", "ann", True, "ann@realm.test", "Ann", "Realm", None, [("password", "same-secret", False), ("otp", "x", None)], ["user"], EXPORTED),
    ("2", "reports", "cat", True, None, "Cat", None, None, [("password", "third-secret", True)], None, EXPORTED),
    ("3", "other", "dan", None, None, None, None, None, None, [], EXPORTED),
]
REALMS = [
    ("reports", True, None, ([("user", "may log in"), ("auditor", None)],), None, EXPORTED),
    ("other", False, None, None, None, EXPORTED),
]
ANN, BOB, USER, CREW, PEOPLE = (
    "uid=ann,ou=people,dc=test", "uid=bob,ou=people,dc=test", "cn=user,dc=test", "cn=crew,dc=test", "ou=people,dc=test"
)
SECRETS = {"same-secret", "other-secret", "third-secret"}


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """The made-up directory and realm as stored tables."""
    folder = str(tmp_path_factory.mktemp("directory"))
    lines = [("dump.ldif", i + 1, line + "\r") for i, line in enumerate(DUMP.split("\n")[:-1])]
    for name, rows in (("ldif_lines", lines), ("exported_users", USERS), ("realms", REALMS)):
        spark.createDataFrame(rows, declared_schema(name)).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def parsed(spark, base):
    """The directory, parsed once for all tests."""
    return Directory(Tables(spark, base).ldif_lines)


def rows(df, *columns):
    """The rows as sorted tuples, after a look for secrets in them."""
    found = [tuple(r) for r in df.select(*columns or "*").collect()]
    assert not [r for r in found if any(secret in str(r) for secret in SECRETS)]
    return sorted(found, key=repr)


def test_ldif_scan(spark, base):
    got = tables.ldif_scan(spark, base).orderBy("record_no", "pos").collect()
    assert {r.file for r in got} == {"dump.ldif"} and 4 not in {r.record_no for r in got}
    assert [(r.record_no, r.pos, r.attr, r.value) for r in got if r.record_no in (2, 3)] == [
        (2, 0, "objectclass", "InetOrgPerson"), (2, 1, "uid", "ann"), (2, 2, "cn", "Ann Å"), (2, 3, "sn", "Lee"),
        (2, 4, "mail", "ann@test.org"), (2, 5, "userpassword", "same-secret"),
        (3, 0, "objectclass", "inetOrgPerson"), (3, 1, "uid", "bob.b"), (3, 2, "cn", "Bob"), (3, 3, "sn", None),
        (3, 4, "userpassword", "other-secret"),
    ]


def test_entries_keep_the_last_record(parsed):
    got = {r.dn_key: r for r in parsed.entries().collect()}
    assert set(got) == {ANN, BOB, USER, CREW, PEOPLE}
    assert got[ANN].n_records == 2 and got[ANN].attrs["cn"] == ["Ann Second"]
    assert got[CREW].n_records == 1 and got[CREW].attrs["cn"] == ["staff", "crew"]


def test_dn_parts(parsed):
    got = rows(parsed.dn_parts().where("record_no = 3"), "dn_key", "pos", "attr", "value")
    assert got == [(BOB, 0, "uid", "bob"), (BOB, 1, "ou", "People"), (BOB, 2, "dc", "test")]


def test_people_and_groups(parsed):
    assert rows(parsed.people()) == [
        ("UID=bob , OU=People,dc=test", BOB, "bob.b", "Bob", None, None),
        ("uid=ann,ou=People,dc=test", ANN, "ann", "Ann Second", "Lee", None),
    ]
    assert rows(parsed.group_rows(), "group_key", "group_name", "pos", "member_dn", "member_key") == [
        (CREW, "staff", None, None, None),
        (USER, "user", 0, "uid=ANN, ou=people,dc=test", ANN),
        (USER, "user", 1, "uid=ann,ou=People,dc=test", ANN),
        (USER, "user", 2, "uid=bob.b,ou=People,dc=test", "uid=bob.b,ou=people,dc=test"),
        (USER, "user", 3, "cn=crew,dc=test", CREW),
    ]


def test_members_and_grants(spark, base, parsed):
    assert rows(parsed.group_members()) == [(USER, "user", ANN, "ann", None)]
    assert rows(parsed.dangling_members()) == [(USER, "user", "uid=bob.b,ou=people,dc=test", "uid=bob.b,ou=People,dc=test")]
    assert rows(group_roles(parsed.group_members(), Tables(spark, base).realms)) == [("reports", "ann", "user", True)]
    assert rows(tables.effective_group_grants(spark, base, parsed)) == [("reports", "ann", "user", 1)]


def test_tree_and_naming(parsed):
    assert rows(parsed.tree()) == [
        (CREW, "dc=test", 2, None, False), (USER, "dc=test", 2, None, False), (PEOPLE, "dc=test", 2, "People", False),
        (ANN, PEOPLE, 3, "People", True), (BOB, PEOPLE, 3, "People", True),
    ]
    assert rows(parsed.naming_mismatch()) == [(BOB, "uid", "bob")]


def test_identities_of_both_stores(spark, base, parsed):
    assert rows(tables.identity_union(spark, base, parsed)) == [
        ("other", "dan", False, None, None, None, None, [], True, False),
        ("reports", "ann", True, True, "ann@realm.test", "Ann", "Realm", ["user"], True, True),
        ("reports", "bob.b", True, True, None, "Bob", None, None, False, True),
        ("reports", "cat", True, True, None, "Cat", None, None, True, False),
    ]


def test_credentials_of_both_stores(spark, base, parsed):
    accounts = latest_accounts(Tables(spark, base).exported_users)
    assert rows(credential_inventory(accounts, parsed.credentials())) == [
        ("reports", "directory", "ann", "password", False), ("reports", "directory", "bob.b", "password", False),
        ("reports", "realm", "ann", "otp", None), ("reports", "realm", "ann", "password", False),
        ("reports", "realm", "cat", "password", True),
    ]
    assert rows(tables.shared_credentials(spark, base, parsed)) == [
        ("reports", "directory", "ann", "directory:ann", 2), ("reports", "realm", "ann", "directory:ann", 2),
    ]


def test_role_and_group_names(spark, base, parsed):
    assert rows(tables.role_group_diff(spark, base, parsed)) == [("auditor", "role_only"), ("staff", "group_only"), ("user", "both")]
