"""DataFrame-to-DataFrame operators: orders, inventory, allocation, audit, reports."""
