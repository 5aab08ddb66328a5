"""Known transaction field values, and transaction predicates shared by several jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellerflow.functions.text import is_non_empty

# Known values sent by the channels. Other values may occur and are stored unchanged.
PLATFORMS = MOBILE, ATM, CARD = ("Mobile App", "ATM", "Card Processor")
TRANSACTION_TYPES = (
    "P2P_TRANSFER",
    "PURCHASE",
    "WITHDRAWAL",
    "DEPOSIT",
    "BILL_PAYMENT",
    "REFUND",
)
AUTHENTICATION_METHODS = ("PASSWORD", "PIN", "BIOMETRIC_SUCCESS", "OTP_SUCCESS", "NONE")


def is_transfer() -> Column:
    """Match P2P transfers between two distinct, non-empty account ids."""
    return (
        (F.col("transaction_type") == "P2P_TRANSFER")
        & is_non_empty("from_account")
        & is_non_empty("to_account")
        & (F.col("from_account") != F.col("to_account"))
    )


def is_from_mobile_device() -> Column:
    """Match mobile transactions with a device id. Terminals are shared by design, so their ids carry no signal."""
    return (F.col("source_platform") == MOBILE) & is_non_empty("device_id")
