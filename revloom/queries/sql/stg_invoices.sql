SELECT COLUMNS(lambda name: name <> 'loaded_at') FROM raw_invoices
