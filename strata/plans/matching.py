"""Customers registered more than once under different ids.

Names are compared without case, padding, punctuation and accents.  An accented
letter may also be missing in the other spelling, and one letter of the first or
last name may be added, dropped or replaced ("José" / "Jose", "Jon" / "John").
Spellings that differ by one letter share a form with at most one letter deleted,
so they are found by a join on these forms and never by comparing all names.

A name alone proves little when many people could bear it.  Two registrations match

* when their birth dates agree (evidence ``birthdate``), or
* when the name is so rare that hardly anyone else should have it by chance,
  judged by how often its first and last name occur apart (evidence ``rare_name``).

Each customer is listed with the smallest id it matches, so a group of any size
gives one row per repeated registration and is never expanded into its pairs.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.keys import norm_key
from strata.plans import silver
from strata.session import checkpoint_dir

#: Most other customers that may be expected to bear a name for it to count as rare.
MOST_NAMESAKES = 0.1
#: Fewest letters of a name that may be spelled differently.
LEAST_LETTERS = 3

#: Latin letters that Unicode doesn't decompose into a base letter and an accent.
PLAIN_LETTERS = {"ß": "s", "æ": "a", "œ": "o", "ø": "o", "ł": "l", "đ": "d", "ð": "d", "þ": "t", "ı": "i"}


def accented_letters() -> dict[str, str]:
    """Lower-case Latin letters with accents and their base letters."""
    found = dict(PLAIN_LETTERS)
    for code in [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)]:
        base = unicodedata.normalize("NFD", chr(code))[0]
        if chr(code).islower() and base.isascii():
            found[chr(code)] = base
    return found


def folded(c: str | Column) -> Column:
    """Lower case with everything but letters and digits removed."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.lower(c), r"[^\p{L}\p{N}]", "")


def unaccented(c: str | Column) -> Column:
    """The folded text with base letters in place of accented ones."""
    letters = accented_letters()
    return F.translate(folded(c), "".join(letters), "".join(letters.values()))


def without_accented(c: str | Column) -> Column:
    """The folded text with accented letters left out."""
    return F.translate(folded(c), "".join(accented_letters()), "")


def near_spellings(names: DataFrame) -> DataFrame:
    """Pairs (name, other) of different names that are one letter apart.

    Names share a deletion form only with names that add one letter to it, so a
    form's group is bounded by the alphabet, however many people there are.
    Names in other scripts, where one sign is much of a name, are left out.
    """
    latin = names.where(F.col("name").rlike(f"^[a-z]{{{LEAST_LETTERS},}}$")).select("name").distinct()
    deleted = F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.overlay("name", F.lit(""), i, F.lit(1)))
    forms = latin.select("name", F.explode(F.array_distinct(F.concat(F.array("name"), deleted))).alias("form"))
    others = forms.withColumnRenamed("name", "other")
    pairs = forms.join(others, "form").where((F.col("name") != F.col("other")) & (F.levenshtein("name", "other") <= 1))
    return pairs.select("name", "other").distinct()


def name_forms(customers: DataFrame) -> DataFrame:
    """One row per customer and way to read its name: (cst_id, birthdate, first, last)."""
    readings = [F.struct(read("cst_firstname").alias("first"), read("cst_lastname").alias("last")) for read in (unaccented, without_accented)]
    forms = customers.select("cst_id", "birthdate", F.explode(F.array_distinct(F.array(*readings))).alias("name"))
    return forms.select("cst_id", "birthdate", "name.first", "name.last").where("cst_id IS NOT NULL AND first != '' AND last != ''")


def spellings_of_names(forms: DataFrame) -> DataFrame:
    """Names with each spelling under which someone is registered, and the namesakes expected by chance.

    (first, last, other_first, other_last, namesakes); a name is a spelling of itself.
    """
    people = forms.select("cst_id").distinct().count() or 1
    full = forms.groupBy("first", "last").agg(F.countDistinct("cst_id").alias("n"))
    share = {part: full.groupBy(part).agg(F.sum("n").alias(f"n_{part}")) for part in ("first", "last")}
    counted = full.join(share["first"], "first").join(share["last"], "last")
    apart = (F.col("n_first") - F.col("n")) * (F.col("n_last") - F.col("n")) / people
    found = counted.select("first", "last", F.col("first").alias("other_first"), F.col("last").alias("other_last"), apart.alias("namesakes"))
    for part, same in (("first", "last"), ("last", "first")):
        near = near_spellings(share[part].select(F.col(part).alias("name"))).withColumnsRenamed({"name": part, "other": f"other_{part}"})
        around = near.join(share[part].withColumnsRenamed({part: f"other_{part}", f"n_{part}": "n_other"}), f"other_{part}")
        around = around.groupBy(part).agg(F.sum("n_other").alias("n_near"))
        registered = full.select(F.col(part).alias(f"other_{part}"), same, F.col("n").alias("n_there"))
        spelled = counted.join(near, part).join(registered, [f"other_{part}", same]).join(around, part)
        chance = (F.col("n_near") - F.col("n_there")) * (F.col(f"n_{same}") - F.col("n") - F.col("n_there")) / people
        found = found.unionByName(
            spelled.select("first", "last", f"other_{part}", F.col(same).alias(f"other_{same}"), F.greatest(chance, F.lit(0.0)).alias("namesakes"))
        )
    return found


def duplicate_customers(customers: DataFrame, most_namesakes: float = MOST_NAMESAKES) -> DataFrame:
    """Customers that match one with a smaller id: its ``original_id`` and the ``evidence``.

    Needs cst_id, cst_key, cst_firstname, cst_lastname and birthdate.  Rows without id
    or with an empty first or last name match nothing; a missing birth date agrees with none.
    """
    checkpoint_dir(customers.sparkSession)
    forms = name_forms(customers).checkpoint()
    spellings = spellings_of_names(forms).checkpoint()
    there = forms.withColumnsRenamed({"first": "other_first", "last": "other_last"})
    names = ["other_first", "other_last"]

    rare = spellings.where(F.col("namesakes") <= most_namesakes)
    rare = rare.join(there.groupBy(*names).agg(F.min("cst_id").alias("original_id")), names)
    rare = rare.groupBy("first", "last").agg(F.min("original_id").alias("original_id"))
    by_name = forms.join(rare, ["first", "last"]).select("cst_id", "original_id", F.lit("rare_name").alias("evidence"))

    born = there.where("birthdate IS NOT NULL").groupBy(*names, "birthdate").agg(F.min("cst_id").alias("original_id"))
    born = spellings.join(born, names).groupBy("first", "last", "birthdate").agg(F.min("original_id").alias("original_id"))
    by_birth = forms.join(born, ["first", "last", "birthdate"]).select("cst_id", "original_id", F.lit("birthdate").alias("evidence"))

    links = by_birth.union(by_name).where("original_id < cst_id")
    least = links.groupBy("cst_id").agg(F.min(F.struct("original_id", "evidence")).alias("link"))
    matched = customers.join(least, "cst_id")
    return matched.select("cst_id", "cst_key", "cst_firstname", "cst_lastname", "link.original_id", "link.evidence")


def fuzzy_customer_match(spark: SparkSession, source_dir: str) -> DataFrame:
    customers = silver.purge_null_ids(silver.silver_customers(spark, source_dir))
    born = silver.silver_demographics(spark, source_dir).groupBy(norm_key("cid").alias("number")).agg(F.min("bdate").alias("birthdate"))
    return duplicate_customers(customers.join(born, norm_key("cst_key") == F.col("number"), "left"))
