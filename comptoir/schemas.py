"""Column lists, widths and calendar constants shared by every job.

The raw exports keep the original French column names: they are the data
contract with the upstream CRM and booking systems.
"""

from __future__ import annotations

import datetime as dt

# Business columns of the client export, in export order.
CLIENT_COLUMNS = (
    "client_id",
    "nom",
    "prenom",
    "date_naissance",
    "genre",
    "email",
    "telephone",
    "ville",
    "segment",
)

# Business columns of the transaction export, in export order.
TRANSACTION_COLUMNS = (
    "transaction_id",
    "client_id",
    "nom_agence",
    "ville_agence",
    "region_agence",
    "date_transaction",
    "type_transaction",
    "montant",
    "canal",
    "statut",
    "frais",
)

# Columns set by the file loader on every exported row.
LOADER_COLUMNS = ("fichier", "recu_le")

# Widths of the all-text staging tables, in characters. A row with a longer
# value is quarantined at load time.
CLIENT_STAGING_WIDTHS = {
    "client_id": 20,
    "nom": 100,
    "prenom": 100,
    "date_naissance": 20,
    "genre": 20,
    "email": 150,
    "telephone": 30,
    "ville": 100,
    "segment": 50,
}
TRANSACTION_STAGING_WIDTHS = {
    "transaction_id": 20,
    "client_id": 20,
    "nom_agence": 150,
    "ville_agence": 100,
    "region_agence": 100,
    "date_transaction": 20,
    "type_transaction": 50,
    "montant": 20,
    "canal": 30,
    "statut": 20,
    "frais": 20,
}

# Widths of the warehouse tables. The phone narrows from 30 characters in
# staging to 20 in the client dimension.
DIM_CLIENT_WIDTHS = {
    "nom": 100,
    "prenom": 100,
    "genre": 10,
    "email": 150,
    "telephone": 20,
    "ville": 100,
    "segment": 50,
}
DIM_CLIENT_REQUIRED = ("nom", "prenom", "segment")

DIM_AGENCE_WIDTHS = {"nom_agence": 150, "ville": 100, "region": 100}
DIM_AGENCE_REQUIRED = ("nom_agence", "ville", "region")

FACT_WIDTHS = {"type_transaction": 50, "canal": 30, "statut": 20}
FACT_REQUIRED = (
    "client_id",
    "agence_id",
    "date_id",
    "montant",
    "type_transaction",
    "canal",
    "statut",
)

# Text columns a transaction needs to be kept.
TRANSACTION_REQUIRED_TEXT = (
    "type_transaction",
    "canal",
    "statut",
    "nom_agence",
    "ville_agence",
    "region_agence",
)

# The date dimension covers these two calendar years, one row per day.
CALENDAR_START = dt.date(2024, 1, 1)
CALENDAR_END = dt.date(2025, 12, 31)

# Unaccented French month names, January first.
MONTH_NAMES = (
    "Janvier",
    "Fevrier",
    "Mars",
    "Avril",
    "Mai",
    "Juin",
    "Juillet",
    "Aout",
    "Septembre",
    "Octobre",
    "Novembre",
    "Decembre",
)

# French day names, Sunday first.
DAY_NAMES = ("Dimanche", "Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi")

# Raw gender spellings accepted by the cleaning rule (case-sensitive, untrimmed).
MALE_SPELLINGS = ("Homme", "H", "M", "Masculin", "Male")
FEMALE_SPELLINGS = ("Femme", "F", "Feminin", "Female")

# Status of a failed and of a pending transaction.
FAILED_STATUS = "Echouee"
PENDING_STATUS = "En cours"

# Table names of the warehouse, from staging to the star.
STAGING_CLIENTS = "staging_clients"
STAGING_TRANSACTIONS = "staging_transactions"
CLEAN_CLIENTS = "staging_clients_clean"
CLEAN_TRANSACTIONS = "staging_transactions_clean"
DIM_DATE = "dim_date"
DIM_CLIENT = "dim_client"
DIM_AGENCE = "dim_agence"
FACT_TRANSACTIONS = "fact_transactions"
