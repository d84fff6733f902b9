-- Each model's predictions against outcomes in ten right-closed bins.
-- uses: judged_predictions
SELECT model_path, bin_index,
       printf('(%s, %.1f]', if(bin_index = 0, '-0.001', printf('%.1f', bin_index / 10)),
              (bin_index + 1) / 10) AS bin,
       count(*) AS samples, avg(p) AS predicted_probability, avg(home_win) AS observed_rate,
       abs(avg(p) - avg(home_win)) AS calibration_error
FROM (
    SELECT *, len([i FOR i IN range(1, 10) IF i * 0.1::DOUBLE < p])::INT AS bin_index
    FROM judged_predictions
)
GROUP BY model_path, bin_index
