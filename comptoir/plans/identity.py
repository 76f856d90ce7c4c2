"""Identity groups: clients linked by a shared e-mail or by surname and phone number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.functions.text import phone_key
from comptoir.operators.components import connected_components


def identity_keys(clients: DataFrame) -> DataFrame:
    """One row per (client, linking key): the e-mail, and the surname with the phone's digits."""
    email = clients.where(F.col("email").isNotNull()).select(
        "client_id", F.concat(F.lit("e:"), F.col("email")).alias("cle")
    )
    phone = phone_key(F.col("telephone"))
    named_phone = clients.where(F.col("nom").isNotNull() & phone.isNotNull()).select(
        "client_id", F.concat(F.lit("t:"), F.col("nom"), F.lit("\u0000"), phone).alias("cle")
    )
    return email.unionByName(named_phone)


def client_identity_groups(clients: DataFrame) -> DataFrame:
    """Clients in a group of two or more linked clients, the group's smallest id and its size."""
    labels = connected_components(identity_keys(clients), "client_id", "cle")
    sizes = labels.groupBy("composante").agg(F.count("*").alias("taille_groupe"))
    return (
        labels.join(sizes.where(F.col("taille_groupe") >= 2), "composante")
        .select("client_id", F.col("composante").alias("groupe_id"), "taille_groupe")
    )
