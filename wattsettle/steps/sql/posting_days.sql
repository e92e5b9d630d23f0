SELECT client_code, folio, loaded_at, loaded_at::DATE AS posted_on FROM invoices
