"""Where each zone of the lake lives, under one root URI.

The root can be any Hadoop-compatible URI (local path, ``hdfs://``,
``gs://``, ``s3a://``); nothing below assumes a local disk.
"""

from __future__ import annotations

from dataclasses import dataclass

ORDER_TOPIC = "order_raw"


@dataclass(frozen=True)
class Lake:
    root: str

    def _at(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    # Raw zone: files as landed.
    @property
    def raw_orders(self) -> str:
        return self._at("raw", ORDER_TOPIC)

    @property
    def raw_users(self) -> str:
        return self._at("raw", "users")

    @property
    def raw_products(self) -> str:
        return self._at("raw", "products")

    @property
    def raw_prices(self) -> str:
        return self._at("raw", "price_history")

    def landed(self, feed: str) -> str:
        """The ids of a feed's records that the raw zone already holds."""
        return self._at("_landed", feed)

    # Layer tables.
    def bronze(self, name: str) -> str:
        return self._at("bronze", name)

    def silver(self, name: str) -> str:
        return self._at("silver", name)

    def gold(self, name: str) -> str:
        return self._at("gold", name)

    def quarantine(self, name: str) -> str:
        return self._at("quarantine", name)

    def report(self, name: str) -> str:
        return self._at("reports", name)

    def checkpoint(self, name: str) -> str:
        return self._at("_checkpoints", name)

    def staging(self, name: str) -> str:
        return self._at("_staging", name)
