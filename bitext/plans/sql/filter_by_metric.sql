-- Report rows with source-language confidence strictly below 0.2.
SELECT * FROM prior_report WHERE lang_identify_prob1 < 0.2
