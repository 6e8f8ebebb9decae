"""Ready-to-run jobs over a folder of raw extracts.

Every job takes a SparkSession and the folder holding the raw extracts
(``contacts``, ``entities``, ``techstacks``, ``customera``, ``customerb`` and,
for the document corpus, ``documents``) and returns a DataFrame.  Jobs that
store tables write them under a fresh folder inside the session's shared
checkpoint folder.  The parameters of the example searches are module
constants below.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicsift.operators import aggregates, clean, employers, fulltext, integrity, joins, mappings
from civicsift.operators import persons, profile, prospects, quarantine, reports, search
from civicsift.plans import adhoc, refresh
from civicsift.plans.flatten import flat_search_table as build_flat
from civicsift.plans.flatten import wide_contact_table as build_wide
from civicsift.functions.text import WHITESPACE
from civicsift.schemas import FLAT_COLUMNS
from civicsift.session import stored, work_folder
from civicsift.sources.store import TableStore
from civicsift.sources.tables import SRC_FILE, SRC_ROW, extract_path, is_directory, read_extract
from civicsift.streaming.ingest import ingest_contacts

# Parameters of the example searches.
TITLE_TERM = "finance"
EMAIL_TERM = "bob"
DISPLAY_NAME_TERM = "county"
TECH_TERM = "permitly"
POPULATION_OP, POPULATION_VALUE = ">", 10000
LONGITUDE_OP, LONGITUDE_VALUE = "<", -100
EMAIL_PATTERN = "bob_"
FULLTEXT_QUERY = "Finances Permitly"
DOCUMENTS_QUERY = "licensed under the terms"
SAMPLE_SIZE, SAMPLE_SEED = 5, 1
MATCH_COLUMNS = ["contact_id", "emails", "title", "tech_names", "sfdc_id", "hubspot_id"]


# -- inputs ------------------------------------------------------------------

def raw(spark: SparkSession, folder: str, name: str, **kw) -> DataFrame:
    return read_extract(spark, folder, name, **kw)


def cleaned(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The five cleaned tables (lazy)."""
    return {
        "contacts": clean.clean_contacts(raw(spark, folder, "contacts", with_order=True)),
        "entities": clean.clean_entities(raw(spark, folder, "entities")),
        "techstacks": clean.clean_techstacks(raw(spark, folder, "techstacks")),
        "customera": clean.clean_mapping(raw(spark, folder, "customera")),
        "customerb": clean.clean_mapping(raw(spark, folder, "customerb")),
    }


def _flat_from(t: dict[str, DataFrame]) -> DataFrame:
    return build_flat(t["contacts"], t["entities"], t["techstacks"], t["customera"], t["customerb"])


def flat(spark: SparkSession, folder: str) -> DataFrame:
    return _flat_from(cleaned(spark, folder))


def _store(spark: SparkSession, name: str) -> TableStore:
    return TableStore(spark, work_folder(spark, name))


# -- loading and cleaning ----------------------------------------------------

def csv_mapping_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Persist the cleaned Customer A mapping as headed CSV and read it back."""
    store = _store(spark, "csv-mapping")
    mapping = cleaned(spark, folder)["customera"]
    store.write_csv("customera_csv", mapping)
    return store.read("customera_csv", fmt="csv", schema=mapping.schema)


def lowercase_headers(spark: SparkSession, folder: str) -> DataFrame:
    return clean.lowercase_headers(raw(spark, folder, "entities", tokens_as_null=False))


def strip_parenthesised(spark: SparkSession, folder: str) -> DataFrame:
    df = raw(spark, folder, "contacts", tokens_as_null=False)
    return clean.with_created_text(df).select("created_at", "created_at_text")


def parse_created_at(spark: SparkSession, folder: str) -> DataFrame:
    df = raw(spark, folder, "contacts", tokens_as_null=False)
    return clean.parse_created(df, dst="created_ts").select("created_at", "created_ts")


def trim_strings(spark: SparkSession, folder: str) -> DataFrame:
    return clean.trim_strings(raw(spark, folder, "contacts", tokens_as_null=False))


def surrogate_ids(spark: SparkSession, folder: str) -> DataFrame:
    df = raw(spark, folder, "contacts", tokens_as_null=False, with_order=True)
    return clean.add_surrogate_ids(df)


def dedupe_rows(spark: SparkSession, folder: str) -> DataFrame:
    return clean.dedupe(raw(spark, folder, "techstacks", tokens_as_null=False))


def clean_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned(spark, folder)["contacts"]


def clean_contacts_dedupe_first(spark: SparkSession, folder: str) -> DataFrame:
    return clean.clean_contacts(raw(spark, folder, "contacts", with_order=True), dedupe_first=True)


def clean_entities(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned(spark, folder)["entities"]


def clean_techstacks(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned(spark, folder)["techstacks"]


def clean_customera(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned(spark, folder)["customera"]


def clean_customerb(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned(spark, folder)["customerb"]


# -- refresh jobs --------------------------------------------------------------

def load_and_clean(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.load_and_clean(spark, folder, _store(spark, "load"))


def seed_crm_mappings(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.seed_crm_mappings(spark, folder, _store(spark, "seed"))


def materialize_search_table(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, "materialize")
    refresh.load_and_clean(spark, folder, store)
    return refresh.materialize_search_table(spark, store)


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.full_refresh(spark, folder, _store(spark, "refresh"))


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.table_counts(cleaned(spark, folder))


def integrity_checks(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaned(spark, folder)
    return integrity.integrity_checks(
        t["contacts"], t["entities"], t["techstacks"], t["customera"], t["customerb"]
    )


def adhoc_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts and CRM coverage per state for entities of at least 1,000 people."""
    t = cleaned(spark, folder)
    tables = dict(t, flattened_data=_flat_from(t))
    return adhoc.run_sql(spark, tables, adhoc.CONTACTS_PER_STATE_SQL, {"min_population": 1000})


def sql_over_stored_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Entities above 10,000 people in neither CRM, with their finance contacts, from stored tables."""
    store = _store(spark, "stored-sql")
    refresh.full_refresh(spark, folder, store)
    return adhoc.run_stored_sql(store, adhoc.FINANCE_PROSPECTS_SQL, {"min_population": 10000})


def entity_hierarchy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts of each place and of all places within it."""
    t = cleaned(spark, folder)
    return reports.entity_hierarchy_rollup(t["contacts"], t["entities"])


def crm_coverage_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Entities, contacts and CRM-covered contacts per state."""
    t = cleaned(spark, folder)
    return reports.crm_coverage_by_state(t["contacts"], t["entities"], t["customera"], t["customerb"])


def shared_email_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Email addresses that appear on more than one cleaned contact."""
    return reports.shared_email_addresses(cleaned(spark, folder)["contacts"])


def technology_adoption(spark: SparkSession, folder: str) -> DataFrame:
    """Entities, contacts and CRM-held entities per technology."""
    t = cleaned(spark, folder)
    return reports.technology_adoption(t["contacts"], t["entities"], t["techstacks"],
                                       t["customera"], t["customerb"])


def stream_contacts_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the contact extract as a stream; return the stored cleaned contacts."""
    root = work_folder(spark, "stream")
    path = extract_path(folder, "contacts")
    if is_directory(spark, path):
        return ingest_contacts(spark, path, root)
    return ingest_contacts(spark, folder, root, file_filter=path.rsplit("/", 1)[-1])


# -- mappings ----------------------------------------------------------------------

def distinct_place_ids(spark: SparkSession, folder: str) -> DataFrame:
    return mappings.distinct_place_ids(cleaned(spark, folder)["entities"])


def sample_place_ids(spark: SparkSession, folder: str) -> DataFrame:
    return mappings.sample_place_ids(cleaned(spark, folder)["entities"], SAMPLE_SIZE, SAMPLE_SEED)


def assign_external_ids(spark: SparkSession, folder: str) -> DataFrame:
    sample = mappings.sample_place_ids(cleaned(spark, folder)["entities"], SAMPLE_SIZE, SAMPLE_SEED)
    return mappings.assign_external_ids(sample, SAMPLE_SEED)


# -- joins and aggregates ------------------------------------------------------

def contacts_entities_join(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaned(spark, folder)
    return joins.contacts_entities_join(t["contacts"], t["entities"])


def entity_tech_join(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaned(spark, folder)
    return joins.entity_tech_join(t["entities"], t["techstacks"])


def crm_mapping_join(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaned(spark, folder)
    return joins.crm_mapping_join(t["entities"], t["customera"], t["customerb"])


def contacts_entities_left_join(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaned(spark, folder)
    return joins.contacts_entities_left_join(t["contacts"], t["entities"])


def tech_names_string(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.tech_names_string(cleaned(spark, folder)["techstacks"])


def tech_names_list(spark: SparkSession, folder: str) -> DataFrame:
    return aggregates.tech_names_list(cleaned(spark, folder)["techstacks"])


def grouped_tech_join(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaned(spark, folder)
    return aggregates.grouped_tech_join(t["entities"], t["techstacks"])


def flat_search_table(spark: SparkSession, folder: str) -> DataFrame:
    return flat(spark, folder)


def wide_contact_table(spark: SparkSession, folder: str) -> DataFrame:
    t = cleaned(spark, folder)
    return build_wide(t["contacts"], t["entities"], t["techstacks"], t["customera"], t["customerb"])


# -- full text -----------------------------------------------------------------

def search_text(spark: SparkSession, folder: str) -> DataFrame:
    return fulltext.search_text(flat(spark, folder))


def tokenize_search_text(spark: SparkSession, folder: str) -> DataFrame:
    return fulltext.tokenize_search_text(fulltext.search_text(flat(spark, folder)))


def stem_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return fulltext.search_vocabulary(fulltext.search_text(flat(spark, folder)))


def fulltext_match(spark: SparkSession, folder: str) -> DataFrame:
    return fulltext.fulltext_match(flat(spark, folder), FULLTEXT_QUERY).select(*MATCH_COLUMNS)


def _stored_flat_and_postings(spark: SparkSession, folder: str) -> tuple[TableStore, DataFrame]:
    store = _store(spark, "postings")
    store.write(refresh.FLAT, flat(spark, folder))
    stored = store.read(refresh.FLAT)
    store.write(refresh.POSTINGS, fulltext.build_postings(stored))
    return store, stored


def build_postings(spark: SparkSession, folder: str) -> DataFrame:
    store, _ = _stored_flat_and_postings(spark, folder)
    return store.read(refresh.POSTINGS)


def postings_lookup(spark: SparkSession, folder: str) -> DataFrame:
    store, stored = _stored_flat_and_postings(spark, folder)
    return fulltext.postings_lookup(store.read(refresh.POSTINGS), stored, FULLTEXT_QUERY).select(
        *MATCH_COLUMNS
    )


def fulltext_email_match(spark: SparkSession, folder: str) -> DataFrame:
    """Full-text search for the smallest single email address in the flat table."""
    f = flat(spark, folder)
    blank_or_separator = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE) + ",;]"
    single = f.where(
        (F.size(F.split("emails", "@")) == 2) & ~F.col("emails").rlike(blank_or_separator)
    )
    row = single.agg(F.min("emails").alias("q")).first()
    query = row["q"] if row is not None and row["q"] is not None else ""
    return fulltext.fulltext_match(f, query).select(*MATCH_COLUMNS)


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    return fulltext.tokenize_documents(raw(spark, folder, "documents", schema=None,
                                           tokens_as_null=False))


def documents_fulltext_match(spark: SparkSession, folder: str) -> DataFrame:
    docs = tokenize_documents(spark, folder)
    return fulltext.fulltext_match(docs, DOCUMENTS_QUERY).select("doc_id")


# -- searches ------------------------------------------------------------------

def title_contains(spark: SparkSession, folder: str) -> DataFrame:
    return search.title_contains(flat(spark, folder), TITLE_TERM)


def emails_contains(spark: SparkSession, folder: str) -> DataFrame:
    return search.emails_contains(flat(spark, folder), EMAIL_TERM)


def display_name_contains(spark: SparkSession, folder: str) -> DataFrame:
    return search.display_name_contains(flat(spark, folder), DISPLAY_NAME_TERM)


def tech_contains(spark: SparkSession, folder: str) -> DataFrame:
    return search.tech_contains(flat(spark, folder), TECH_TERM)


def population_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return search.numeric_filter(flat(spark, folder), "pop_estimate_2022", POPULATION_OP,
                                 POPULATION_VALUE)


def longitude_below(spark: SparkSession, folder: str) -> DataFrame:
    return search.numeric_filter(flat(spark, folder), "long", LONGITUDE_OP, LONGITUDE_VALUE)


def crm_id_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the smallest Customer A id present in the flat table."""
    f = flat(spark, folder)
    smallest = f.agg(F.min("sfdc_id")).scalar()
    return f.where(F.col("sfdc_id") == smallest)


def combined_filter(spark: SparkSession, folder: str) -> DataFrame:
    return search.combined_filter(flat(spark, folder), EMAIL_TERM, TECH_TERM, POPULATION_OP,
                                  POPULATION_VALUE)


def crm_a_members(spark: SparkSession, folder: str) -> DataFrame:
    return search.crm_members(flat(spark, folder), "a")


def crm_b_members(spark: SparkSession, folder: str) -> DataFrame:
    return search.crm_members(flat(spark, folder), "b")


def crm_any_members(spark: SparkSession, folder: str) -> DataFrame:
    return search.crm_members(flat(spark, folder), "all")


def pattern_email_search(spark: SparkSession, folder: str) -> DataFrame:
    return search.emails_contains(flat(spark, folder), EMAIL_PATTERN, pattern=True)


def result_count_preview(spark: SparkSession, folder: str) -> DataFrame:
    matches = combined_filter(spark, folder)
    return search.count_and_preview(
        matches, ["contact_id", "sfdc_id", "hubspot_id"],
        ["contact_id", "emails", "title", "sfdc_id", "hubspot_id"],
    )


# -- profiling -----------------------------------------------------------------

def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    return profile.preview(raw(spark, folder, "contacts", with_order=True))


def schema_report(spark: SparkSession, folder: str) -> DataFrame:
    return profile.schema_report(raw(spark, folder, "contacts"))


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profile.numeric_summary(raw(spark, folder, "entities", tokens_as_null=False))


def numeric_summary_approx(spark: SparkSession, folder: str) -> DataFrame:
    return profile.numeric_summary_approx(raw(spark, folder, "entities", tokens_as_null=False))


def text_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profile.text_summary(raw(spark, folder, "contacts"))


def missing_report(spark: SparkSession, folder: str) -> DataFrame:
    tables = {n: raw(spark, folder, n, tokens_as_null=False)
              for n in ("contacts", "entities", "techstacks")}
    return profile.missing_report(tables)


def top_titles(spark: SparkSession, folder: str) -> DataFrame:
    return profile.top_values(raw(spark, folder, "contacts"), "title")


def top_departments(spark: SparkSession, folder: str) -> DataFrame:
    return profile.top_values(raw(spark, folder, "contacts"), "department")


def email_domains(spark: SparkSession, folder: str) -> DataFrame:
    return profile.email_domains(raw(spark, folder, "contacts"))


def top_email_domains(spark: SparkSession, folder: str) -> DataFrame:
    return profile.top_email_domains(raw(spark, folder, "contacts"))


def distinct_states(spark: SparkSession, folder: str) -> DataFrame:
    return profile.distinct_values(raw(spark, folder, "entities"), "State_Abbr", name="state_abbr")


def population_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profile.histogram(raw(spark, folder, "entities", tokens_as_null=False), "Pop_Estimate_2022")


def population_density(spark: SparkSession, folder: str) -> DataFrame:
    return profile.kernel_density(raw(spark, folder, "entities", tokens_as_null=False),
                                  "Pop_Estimate_2022")


def join_preview(spark: SparkSession, folder: str) -> DataFrame:
    contacts = raw(spark, folder, "contacts", with_order=True)
    entities = clean.lowercase_headers(raw(spark, folder, "entities", with_order=True))
    return profile.join_preview(contacts, entities).select(
        "place_id", "emails", "title", "url_x", "display_name", "url_y"
    )


def profile_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The whole profiling pass over the raw extracts, as one long report.

    Columns: report, table_name, column_name, row, statistic, value (text).  Lines
    with the same report, table, column and row belong together; ``row`` is the
    rank, bin, point or preview row they describe, NULL where there is only one.
    """
    tables = {n: raw(spark, folder, n, with_order=True) for n in ("contacts", "entities", "techstacks")}
    plain = {n: df.drop(SRC_FILE, SRC_ROW) for n, df in tables.items()}
    contacts, entities = plain["contacts"], plain["entities"]
    parts = []

    def add(df: DataFrame, report: str, table: Column, column: Column, stats: list[str], row: Column | None = None) -> None:
        lines = F.explode(F.array(*[
            F.struct(F.lit(s).alias("statistic"), F.col(s).cast("string").alias("value")) for s in stats
        ]))
        parts.append(df.select(
            F.lit(report).alias("report"), table.alias("table_name"), column.alias("column_name"),
            (F.lit(None) if row is None else row).cast("bigint").alias("row"), lines.alias("line"),
        ).select("report", "table_name", "column_name", "row", "line.*"))

    def add_rows(df: DataFrame, report: str, table: str) -> None:
        """A few whole rows in order, which one task holds."""
        numbered = df.withColumn("_row", F.monotonically_increasing_id() + 1)
        add(numbered, report, F.lit(table), F.lit(None).cast("string"), df.columns, F.col("_row"))

    name = F.col("column_name")
    for table, df in plain.items():
        add_rows(profile.preview(tables[table]), "preview", table)
        add(profile.schema_report(df), "schema", F.lit(table), name, ["position", "data_type", "non_null"])
        add(profile.text_summary(df), "text_summary", F.lit(table), name, ["count", "unique", "top", "freq"])
        add(profile.numeric_summary(df), "numeric_summary", F.lit(table), name,
            ["count", "mean", "std", "min", "q25", "q50", "q75", "max"])
    add(profile.missing_report(plain), "missing", F.col("table_name"), name, ["missing"])
    for column, top in (
        ("title", profile.top_values(contacts, "title")),
        ("department", profile.top_values(contacts, "department")),
        ("email_domain", profile.top_email_domains(contacts)),
    ):
        add(top.withColumnRenamed(column, "value"), "top_values", F.lit("contacts"), F.lit(column),
            ["value", "count"], F.col("rank"))
    population = (F.lit("entities"), F.lit("Pop_Estimate_2022"))
    add(profile.distinct_values(entities, "State_Abbr", name="value"), "distinct", F.lit("entities"),
        F.lit("State_Abbr"), ["value"])
    add(profile.histogram(entities, "Pop_Estimate_2022"), "histogram", *population,
        ["bin_start", "bin_end", "count"], F.col("bin"))
    add(profile.kernel_density(entities, "Pop_Estimate_2022"), "density", *population,
        ["x", "density", "scaled"], F.col("point"))
    add_rows(join_preview(spark, folder), "join_preview", "contacts")
    return reduce(DataFrame.unionByName, parts)


def resolve_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Contact rows of the same person merged into one record each."""
    return persons.resolve_contacts(cleaned(spark, folder)["contacts"])


def repair_contact_places(spark: SparkSession, folder: str) -> DataFrame:
    """The employer of every contact without a known place, as far as its email domain tells.

    The contacts are stored with the places found, so that a search table built from them has these contacts too.
    """
    t = cleaned(spark, folder)
    store = _store(spark, "repaired-places")
    store.write("found_places", employers.find_places(t["contacts"], t["entities"]))
    store.write("contacts", employers.with_found_places(t["contacts"], store.read("found_places")))
    return store.read("found_places")


def crm_prospect_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Entities not yet in Customer A's CRM, scored by how much they resemble those in it."""
    t = cleaned(spark, folder)
    return prospects.prospect_scores(t["entities"], t["techstacks"], t["customera"], "sfdc_id")


def saved_search_matches(spark: SparkSession, folder: str) -> DataFrame:
    """How many contacts match each saved search; every contact title is one.

    The matches themselves are stored as (search, contact_id).
    """
    t = cleaned(spark, folder)
    store = _store(spark, "saved-searches")
    searches = t["contacts"].where("title IS NOT NULL").select(F.lower("title").alias("search")).distinct()
    store.write("flat", _flat_from(t))
    store.write("matches", fulltext.match_searches(store.read("flat"), searches))
    counts = store.read("matches").groupBy("search").agg(F.count("*").alias("n"))
    return searches.join(counts, "search", "left").select("search", F.coalesce("n", F.lit(0)).alias("matching_contacts"))


def quarantine_invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Store the valid rows of each cleaned table, and the others apart with a reason; returns their counts."""
    t = cleaned(spark, folder)
    contacts = raw(spark, folder, "contacts", with_order=True).withColumn("created_raw", F.col("created_at"))
    store = _store(spark, "quarantine")

    def keep(name: str, checked: DataFrame) -> DataFrame:
        checked = stored(checked, f"checked-{name}")
        accepted = F.col("reason") == quarantine.ACCEPTED
        store.write(name, checked.where(accepted).drop("reason", "created_raw"))
        store.write(f"{name}_quarantine", checked.where(~accepted))
        return checked.groupBy(F.lit(name).alias("table_name"), "reason").agg(F.count("*").alias("row_count"))

    counts = [keep("entities", quarantine.check_entities(t["entities"]))]
    places = store.read("entities").select("place_id").distinct()
    unread = F.col("created_raw").isNotNull() & F.col("created_at").isNull()
    counts += [
        keep("contacts", quarantine.check_places(clean.clean_contacts(contacts), places, ("bad_created_at", unread))),
        keep("techstacks", quarantine.check_places(t["techstacks"], places)),
        keep("customera", quarantine.check_mapping(t["customera"], "sfdc_id", places)),
        keep("customerb", quarantine.check_mapping(t["customerb"], "hubspot_id", places)),
    ]
    return reduce(DataFrame.unionByName, counts)


__all__ = [n for n in dir() if not n.startswith("_")] + ["FLAT_COLUMNS"]
