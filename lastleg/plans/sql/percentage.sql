-- The column `part` in percent of the column `whole`, rounded half up in whole numbers.
((20000 * part + whole) // (2 * nullif(whole, 0)) * 0.01)::DECIMAL(5, 2)
