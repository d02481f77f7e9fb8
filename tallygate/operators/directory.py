"""Directory tables built from parsed LDIF dumps.

An entry is identified by its ``dn_key`` (see ``functions.dn``).  When a
key occurs in several records, the record with the greatest file, then the
greatest record number, is kept.  People and groups are derived from the
kept records' attribute rows with aggregates, never by gathering a large
group's members into one row, so a group holding a third of all people is
still processed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.functions.dn import dn_key, dn_split, parent_key, rdn_attr, rdn_value
from tallygate.functions.scan import scan_markers
from tallygate.operators.identity import DIRECTORY_REALM, defined_roles
from tallygate.session import checkpoint_root
from tallygate.sources.ldif import ldif_records, parsed_lines


class Directory:
    """Parsed dump lines with the kept record of every entry, reused by all directory tables."""

    def __init__(self, lines: DataFrame):
        # Parsing is several blocked scans deep; the parsed lines are written
        # once to the checkpoint folder so every directory table reads them
        # instead of re-planning and re-running the parse.
        checkpoint_root(lines.sparkSession)
        # Password lines are left out of the stored copy and parsed anew where
        # they are asked for.
        everything = parsed_lines(lines)
        secret = F.coalesce(F.col("attr") == "userpassword", F.lit(False))
        parsed = everything.filter(~secret).checkpoint()
        records = ldif_records(parsed)
        self.records = records
        self.entry_records = records.filter(~F.col("is_change")).withColumn("dn_key", dn_key(F.col("dn")))
        kept = self.entry_records.groupBy("dn_key").agg(
            F.max(F.struct("file", "record_no", "dn")).alias("k"), F.count(F.lit(1)).cast("int").alias("n_records")
        )
        self.kept = kept.select(
            "dn_key", F.col("k.file").alias("file"), F.col("k.record_no").alias("record_no"), F.col("k.dn").alias("dn"), "n_records"
        )
        columns = ["file", "record_no", "dn", "pos", "attr", "value"]
        self.scan = parsed.filter(~F.col("is_dn") & ~F.col("is_change")).select(*columns)
        self.passwords = everything.filter(secret & ~F.col("is_dn") & ~F.col("is_change")).select(*columns)
        self.kept_rows = self.scan.join(self.kept.select("file", "record_no", "dn_key"), ["file", "record_no"], "left_semi")

    # ---------------------------------------------------------------- entries
    def entries(self) -> DataFrame:
        """One row per dn_key: (dn_key, dn, attrs MAP<attr, values in line order>, n_records)."""
        rows = self.scan.unionByName(self.passwords).join(self.kept.select("file", "record_no", "dn_key"), ["file", "record_no"])
        per_attr = rows.groupBy("dn_key", "attr").agg(
            F.min("pos").alias("first_pos"), F.sort_array(F.collect_list(F.struct("pos", "value"))).alias("vals")
        )
        per_entry = per_attr.groupBy("dn_key").agg(
            F.sort_array(
                F.collect_list(F.struct("first_pos", "attr", F.transform("vals", lambda v: v["value"]).alias("values")))
            ).alias("kv")
        )
        attrs = per_entry.select(
            "dn_key", F.map_from_entries(F.transform("kv", lambda e: F.struct(e["attr"], e["values"]))).alias("attrs")
        )
        return self.kept.join(attrs, "dn_key", "left").select(
            "dn_key", "dn", F.coalesce("attrs", F.create_map().cast("map<string,array<string>>")).alias("attrs"), "n_records"
        )

    def _entry_facts(self) -> DataFrame:
        """Per kept record: object-class flags and the first value of the naming attributes."""
        r = self.kept_rows
        oc = F.lower(F.col("value"))
        is_oc = F.col("attr") == "objectclass"

        def first(attr: str):
            hit = F.col("attr") == attr
            return F.min_by(F.when(hit, F.col("value")), F.when(hit, F.col("pos"))).alias(attr)

        return r.groupBy("file", "record_no").agg(
            F.max(is_oc & (oc == "inetorgperson")).alias("is_person"),
            F.max(is_oc & (oc == "groupofnames")).alias("is_group"),
            first("uid"),
            first("cn"),
            first("sn"),
            first("mail"),
        )

    def people(self) -> DataFrame:
        """Person entries: (dn, dn_key, uid, cn, sn, mail), first value of each attribute."""
        facts = self._entry_facts().filter("is_person")
        return self.kept.join(facts, ["file", "record_no"]).select("dn", "dn_key", "uid", "cn", "sn", "mail")

    def groups(self) -> DataFrame:
        """Group entries: (group_dn, group_key, group_name)."""
        facts = self._entry_facts().filter("is_group")
        return self.kept.join(facts, ["file", "record_no"]).select(
            F.col("dn").alias("group_dn"), F.col("dn_key").alias("group_key"), F.col("cn").alias("group_name"), "file", "record_no"
        )

    def group_rows(self) -> DataFrame:
        """One row per member value of every group; an empty group keeps one NULL-member row.

        Columns: group_dn, group_key, group_name, pos, member_dn, member_key.
        """
        groups = self.groups()
        members = self.kept_rows.join(groups.select("file", "record_no"), ["file", "record_no"], "left_semi")
        members = scan_markers(
            members, ["file", "record_no"], "pos", counts={"__n_member": F.col("attr") == "member"}
        ).filter(F.col("attr") == "member")
        members = members.select(
            "file",
            "record_no",
            (F.col("__n_member") - 1).cast("int").alias("pos"),
            F.col("value").alias("member_dn"),
            dn_key(F.col("value")).alias("member_key"),
        )
        with_members = groups.join(members, ["file", "record_no"])
        empty = groups.join(members.select("file", "record_no"), ["file", "record_no"], "left_anti").select(
            *groups.columns,
            F.lit(None).cast("int").alias("pos"),
            F.lit(None).cast("string").alias("member_dn"),
            F.lit(None).cast("string").alias("member_key"),
        )
        cols = ["group_dn", "group_key", "group_name", "pos", "member_dn", "member_key"]
        return with_members.select(*cols).unionByName(empty.select(*cols))

    # ------------------------------------------------------------ derived tables
    def dn_parts(self) -> DataFrame:
        """Every entry record's DN split into ordered parts with the record's dn_key."""
        r = self.entry_records
        return r.select(
            "file", "record_no", "dn", "dn_key", F.posexplode(dn_split(F.col("dn"))).alias("pos", "part")
        ).select(
            "file",
            "record_no",
            "dn",
            "dn_key",
            F.col("pos").cast("int").alias("pos"),
            rdn_attr(F.col("part")).alias("attr"),
            rdn_value(F.col("part")).alias("value"),
        )

    def group_members(self) -> DataFrame:
        """Direct members resolved to people by normalised DN: one row per (group_key, person_key)."""
        rows = self.group_rows().filter(F.col("member_key").isNotNull())
        people = self.people().select(F.col("dn_key").alias("member_key"), "uid", "mail")
        return (
            rows.join(people, "member_key")
            .select("group_key", "group_name", F.col("member_key").alias("person_key"), "uid", "mail")
            .dropDuplicates(["group_key", "person_key"])
        )

    def dangling_members(self) -> DataFrame:
        """Member references that point at no entry, one row per (group_key, member_key)."""
        rows = self.group_rows().filter(F.col("member_key").isNotNull())
        keys = self.kept.select(F.col("dn_key").alias("member_key"))
        return (
            rows.join(keys, "member_key", "left_anti")
            .groupBy("group_key", "member_key")
            .agg(F.first("group_name").alias("group_name"), F.min_by("member_dn", "pos").alias("member_dn"))
            .select("group_key", "group_name", "member_key", "member_dn")
        )

    def tree(self) -> DataFrame:
        """(dn_key, parent_key, depth, unit, parent_exists) for every entry."""
        k = self.kept
        parts = dn_split(F.col("dn"))
        unit_part = F.filter(parts, lambda p: rdn_attr(p) == "ou")
        d = k.select(
            "dn_key",
            parent_key(F.col("dn_key")).alias("parent_key"),
            F.size(F.split("dn_key", r"(?<!\\),")).cast("int").alias("depth"),
            F.when(F.size(unit_part) > 0, rdn_value(F.element_at(unit_part, 1))).alias("unit"),
        )
        parents = k.select(F.col("dn_key").alias("parent_key")).withColumn("parent_exists", F.lit(True))
        return d.join(parents, "parent_key", "left").select(
            "dn_key", "parent_key", "depth", "unit", F.coalesce("parent_exists", F.lit(False)).alias("parent_exists")
        )

    def naming_mismatch(self) -> DataFrame:
        """Entries none of whose values of the naming attribute equals the RDN value (ignoring case)."""
        first_part = F.element_at(dn_split(F.col("dn")), 1)
        r = self.kept_rows.withColumn("rdn_attr", rdn_attr(first_part)).withColumn("rdn_value", rdn_value(first_part))
        match = (F.col("attr") == F.col("rdn_attr")) & (F.lower("value") == F.lower("rdn_value"))
        hits = r.groupBy("file", "record_no").agg(F.max(F.coalesce(match, F.lit(False))).alias("hit"))
        k = self.kept.withColumn("rdn_attr", rdn_attr(first_part)).withColumn("rdn_value", rdn_value(first_part))
        return (
            k.join(hits, ["file", "record_no"], "left")
            .filter(~F.coalesce("hit", F.lit(False)))
            .select("dn_key", "rdn_attr", "rdn_value")
        )

    def credentials(self) -> DataFrame:
        """userPassword values of people: (dn_key, uid, value).  Secret: internal use only."""
        people = self.people().select("dn_key", "uid")
        pw = self.passwords.join(
            self.kept.select("file", "record_no", "dn_key"), ["file", "record_no"]
        )
        return pw.join(people, "dn_key").select("dn_key", "uid", "value")


def group_roles(members: DataFrame, realms: DataFrame, realm: str = DIRECTORY_REALM) -> DataFrame:
    """Direct membership of a group named like a role of ``realm`` becomes a grant."""
    roles = defined_roles(realms).filter(F.col("realm") == realm).select(F.col("role").alias("group_name"))
    return (
        members.filter(F.col("uid").isNotNull())
        .join(roles, "group_name", "left_semi")
        .select(F.lit(realm).alias("realm"), F.col("uid").alias("username"), F.col("group_name").alias("role"))
        .distinct()
        .withColumn("role_defined", F.lit(True))
    )


def nested_group_closure(group_rows: DataFrame, people: DataFrame) -> DataFrame:
    """Effective (group_key, person_key) membership through nested groups, with least depth.

    Group-to-group reachability is found by breadth-first expansion: each
    round joins the newest pairs with the group edges and keeps pairs not seen
    before, so cycles end the loop.  Data stays distributed; the driver only
    checks whether a round found anything.  Lineage is cut every round with
    a reliable checkpoint.
    """
    checkpoint_root(group_rows.sparkSession)
    rows = group_rows.select("group_key", "group_name", "member_key").checkpoint()
    people = people.select("dn_key", "uid").checkpoint()
    groups = rows.select("group_key", "group_name").distinct()
    edges = rows.filter(F.col("member_key").isNotNull()).select("group_key", "member_key").distinct()
    g2g = edges.join(groups.select(F.col("group_key").alias("member_key")), "member_key", "left_semi").select(
        F.col("group_key").alias("src"), F.col("member_key").alias("dst")
    )
    reach = groups.select(F.col("group_key").alias("root"), F.col("group_key").alias("via"), F.lit(0).alias("depth"))
    frontier = reach
    while True:
        step = (
            frontier.join(g2g, frontier["via"] == g2g["src"])
            .select("root", F.col("dst").alias("via"), (F.col("depth") + 1).alias("depth"))
            .dropDuplicates(["root", "via"])
        )
        new = step.join(reach, ["root", "via"], "left_anti").checkpoint()
        if new.isEmpty():
            break
        reach = reach.unionByName(new)
        frontier = new
    person_edges = edges.join(people.select(F.col("dn_key").alias("member_key"), "uid"), "member_key").select(
        F.col("group_key").alias("via"), F.col("member_key").alias("person_key"), "uid"
    )
    closure = (
        reach.join(person_edges, "via")
        .groupBy("root", "person_key")
        .agg(F.min(F.col("depth") + 1).alias("depth"), F.first("uid").alias("uid"))
    )
    return closure.join(groups.withColumnRenamed("group_key", "root"), "root").select(
        F.col("root").alias("group_key"), "group_name", "person_key", "uid", F.col("depth").cast("int").alias("depth")
    )


def effective_group_grants(closure: DataFrame, realms: DataFrame, realm: str = DIRECTORY_REALM) -> DataFrame:
    """Grants of ``realm`` from nested membership, with the least depth giving each."""
    roles = defined_roles(realms).filter(F.col("realm") == realm).select(F.col("role").alias("group_name"))
    return (
        closure.filter(F.col("uid").isNotNull())
        .join(roles, "group_name", "left_semi")
        .groupBy(F.col("uid").alias("username"), F.col("group_name").alias("role"))
        .agg(F.min("depth").cast("int").alias("source_depth"))
        .select(F.lit(realm).alias("realm"), "username", "role", "source_depth")
    )
