"""Transform feed aggregates into product-level facts, the product dimension and the clean facts used by reports."""
