"""Sales: from topic messages to warehouse tables, search documents, reports and models."""
