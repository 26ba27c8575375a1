"""Category mappings, column lists and declared schemas of the bronze, silver and gold layers."""

import re
from collections.abc import Iterable, Mapping

KEY = "client_id"
SIGNUP_DATE = "date_souscription"
REVENUE = "revenu_mensuel_recurrent_eur"
CHURN = "churn"
LIFETIME_VALUE = "valeur_vie_client_eur"
HEALTH = "sante_compte_fin_periode"
TARGETS = (CHURN, LIFETIME_VALUE)

# Maps each value of the split column, `jeu`, to its train, validation or test role.
SPLIT_ROLES = {"TRAIN": "train", "VAL": "validation", "TEST": "test"}

# Maps the manually entered labels of each categorical column to their codes, in declared order.
CATEGORY_CODES = {
    "jour_souscription": {
        "lundi": "L",
        "mardi": "M",
        "mercredi": "ME",
        "jeudi": "J",
        "vendredi": "V",
        "samedi": "S",
        "dimanche": "D",
    },
    "secteur": {
        "tech": "TE",
        "finance": "FI",
        "commerce": "CO",
        "santé": "SA",
        "industrie": "IN",
        "public": "PB",
        "éducation": "EN",
    },
    "pays": {
        "france": "FR",
        "espagne": "ES",
        "canada": "CA",
        "allemagne": "DE",
        "suisse": "CH",
        "belgique": "BE",
    },
    "taille_entreprise": {"tpe": "TPE", "pme": "PME", "eti": "ETI", "ge": "GE"},
    "plan": {"starter": "STR", "pro": "PRO", "business": "BUS", "enterprise": "ENT"},
    "couleur_theme_interface": {
        "clair": "C",
        "vert": "VE",
        "bleu": "B",
        "violet": "V",
        "sombre": "S",
    },
    "groupe_experimentation": {"a": "A", "b": "B", "control": "C"},
}

# Boolean mapping for the plan catalog's yes/no column.
YES_NO = {"oui": True, "non": False}

# Tenure levels and their right-closed bin edges, in months.
TENURE_LEVELS = ("RECENT", "ETABLI", "ANCIEN")
TENURE_EDGES = (0, 3, 12, float("inf"))

# Codes that are one-hot encoded in gold, by column.
ENCODED_CODES = {
    **{
        name: tuple(label_to_code.values())
        for name, label_to_code in list(CATEGORY_CODES.items())[:6]
    },
    "code_datacenter": ("eu-w1", "eu-w3", "us-e1", "ap-s1"),
    "groupe_experimentation": tuple(CATEGORY_CODES["groupe_experimentation"].values()),
    "polarite_csm": ("ALERTE", "NEUTRE", "POSITIF", "ABSENT"),
    "niveau_anciennete": TENURE_LEVELS,
}

# Account export columns, in file order, with their types after cleaning.
EXPORT_TYPES = {
    KEY: "string",
    SIGNUP_DATE: "date",
    "jour_souscription": "string",
    "secteur": "string",
    "pays": "string",
    "taille_entreprise": "string",
    "plan": "string",
    "anciennete_mois": "int",
    "sieges_souscrits": "int",
    "utilisateurs_actifs": "int",
    "taux_adoption_pct": "decimal(5,2)",
    "connexions_30j": "int",
    "heures_usage_30j": "decimal(7,2)",
    "fonctionnalites_total": "int",
    "fonctionnalites_utilisees": "int",
    "nb_integrations": "int",
    "derniere_connexion_jours": "int",
    "tickets_support_90j": "int",
    "delai_reponse_support_h": "decimal(6,2)",
    "csat": "int",
    "retards_paiement_12m": "int",
    REVENUE: "decimal(12,2)",
    "couleur_theme_interface": "string",
    "code_datacenter": "string",
    "groupe_experimentation": "string",
    "commentaire_csm": "string",
    HEALTH: "int",
    LIFETIME_VALUE: "decimal(14,2)",
    CHURN: "int",
}

# Plan catalog columns, in file order, with their types after cleaning.
CATALOG_TYPES = {
    "plan": "string",
    "prix_mensuel_par_siege_eur": "decimal(8,2)",
    "fonctionnalites_incluses": "int",
    "sla_reponse_h": "int",
    "quota_stockage_go": "int",
    "support_dedie": "boolean",
}

FEED_COLUMNS = {
    "accounts": tuple(EXPORT_TYPES),
    "sample": tuple(EXPORT_TYPES),
    "catalog": tuple(CATALOG_TYPES),
}
SOURCE_ORDER = ("source_file", "source_line", "row_id")


def indicator_name(column: str, code: str) -> str:
    """Return the indicator column name for a category code, such as `code_datacenter_eu_w1`."""
    return "_".join([column, *re.findall("[a-z0-9]+", code.lower())])


def get_indicator_names(columns: Iterable[str]) -> tuple[str, ...]:
    """Return all indicator column names for the given one-hot encoded columns."""
    return tuple(
        indicator_name(column, code)
        for column in columns
        for code in ENCODED_CODES[column]
    )


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )


def bronze_types(feed: str) -> dict[str, str]:
    """Return a feed's bronze schema: a load-order row ID, the feed's columns as strings, then lineage columns."""
    return {
        "row_id": "bigint",
        **dict.fromkeys(FEED_COLUMNS[feed], "string"),
        "source_file": "string",
        "source_line": "bigint",
        "ingested_at": "timestamp_ntz",
    }


# The plan's feature count is excluded from silver because the plan catalog is its single source of truth.
SILVER_TYPES = {
    **{
        name: data_type
        for name, data_type in EXPORT_TYPES.items()
        if name != "fonctionnalites_total"
    },
    "polarite_csm": "string",
    "jeu": "string",
}
NUMERIC_COLUMNS = tuple(
    name
    for name, data_type in SILVER_TYPES.items()
    if data_type not in ("string", "date")
)

# Health is observed at the end of the period and leaks the churn target, so it is never a feature.
MEASURES = tuple(name for name in NUMERIC_COLUMNS if name not in (HEALTH, *TARGETS))
DERIVED_TYPES = {
    "inactivite_relative": "decimal(10,2)",
    "inactif_30j": "int",
    "taux_fonctionnalites": "decimal(5,2)",
}
INDICATORS = get_indicator_names(ENCODED_CODES)

GOLD_TYPES = {
    **{
        name: data_type
        for name, data_type in SILVER_TYPES.items()
        if name != "commentaire_csm"
    },
    **DERIVED_TYPES,
    "niveau_anciennete": "string",
    **dict.fromkeys(INDICATORS, "int"),
}
FEATURES = (*MEASURES, *DERIVED_TYPES, *INDICATORS)
GOLD_NUMERIC_COLUMNS = (*FEATURES, HEALTH, LIFETIME_VALUE, CHURN)


def features_without(columns: Iterable[str]) -> tuple[str, ...]:
    """Return all features except the indicators of the given one-hot encoded columns."""
    columns = tuple(columns)
    if unknown_columns := sorted(set(columns) - set(ENCODED_CODES)):
        raise ValueError(f"not encoded columns: {unknown_columns}")
    excluded_indicators = set(get_indicator_names(columns))
    return tuple(name for name in FEATURES if name not in excluded_indicators)


# Encoded columns with negligible predictive power for churn, excluded from the final churn model.
WEAK_CATEGORIES = (*CATEGORY_CODES, "code_datacenter")
REDUCED_FEATURES = features_without(WEAK_CATEGORIES)

# Features of the linear lifetime-value model, in descending order of importance.
LINEAR_VALUE_FEATURES = (
    REVENUE,
    "taille_entreprise_ge",
    "plan_ent",
    "fonctionnalites_utilisees",
    "delai_reponse_support_h",
    "taille_entreprise_tpe",
    "plan_str",
    "taille_entreprise_pme",
)
