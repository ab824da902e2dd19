-- An export that is loaded again equals its source.
SELECT * REPLACE (if(isnan(obs_value), NULL, obs_value) AS obs_value) FROM employment_obs
