"""Where data comes from and goes to: source tables, the table store and landing-file codecs."""

from tillroll.sources.store import TableStore, work_root
from tillroll.sources.tables import read_source, read_source_optional, read_in_stored_order

__all__ = ["TableStore", "read_in_stored_order", "read_source", "read_source_optional", "work_root"]
