"""The columns of per-device window status.

A row says that a device was online in a window and whether it reported a fault.
"""

DEVICE_WINDOW_COLUMNS = ["dev_id", "window_start", "window_end", "is_faulty"]
