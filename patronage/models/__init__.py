"""Models trained on customer and purchase data that can be persisted and applied to new rows."""
